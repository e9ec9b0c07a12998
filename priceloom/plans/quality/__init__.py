"""Data quality checks for parse errors, dropped rows and drift that lenient cleaning would hide."""
