"""Load license detection rules from a plain text file."""

from pathlib import Path
from typing import NamedTuple

BUILT_IN_RULES = Path(__file__).with_name("license_rules.txt")

# Match confidence (0 to 100) for each section of a rule file.
PRIORITIES = {"text": 100, "version": 90, "name": 70, "base": 70, "hint": 40}
# Macros that are expanded in rule patterns.
MACROS = {
    "<license>": "licen[sc]e",
    "<licensed>": "(?:licen[sc]ed|released|distributed|published|available|provided) under",
    "<the>": "(?:the )?(?:terms of (?:the )?)?",
    "<v>": "(?:version |ver |v ?)?",
    "<cc>": "(?:creative commons|cc)",
    "<by>": "(?:attribution|by)",
    "<nc>": "(?:non ?commercial|nc)",
    "<sa>": "(?:share ?alike|sa)",
    "<nd>": "(?:no ?deriv(?:s|atives?(?: works)?)|nd)",
    "<few>": "(?:[^ ]+ ){0,8}?",
}


class Rule(NamedTuple):
    """A regex rule matched against lowercase words separated by single spaces.

    Every match must contain one of the ``keywords`` as a whole word.
    """

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    is_base: bool = False


def load_rules(path: Path = BUILT_IN_RULES) -> list[Rule]:
    """Load rules from a local file, preserving order. See the built-in file for the format."""
    rules, section = [], ""
    for line in path.read_text(encoding="utf-8").splitlines():
        if line.startswith("["):
            section = line.strip("[]")
        elif line.strip() and not line.startswith("#"):
            label, raw_keywords, pattern = line.split(maxsplit=2)
            for macro, expansion in MACROS.items():
                pattern = pattern.replace(macro, expansion)
            keywords = tuple(raw_keywords.split(","))
            rules.append(
                Rule(label, keywords, pattern, PRIORITIES[section], section == "base")
            )
    return rules
