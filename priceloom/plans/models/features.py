"""Shared SQL expressions for model features and train/test splits."""

# Hold out one in this many labelled games, so that every run can evaluate its model.
TEST_SPLIT_MODULUS = 5


def split_name(is_labelled: str, otherwise: str = "unlabelled") -> str:
    """Assign labelled games to ``train`` or ``test`` by ``row_id``, and others to ``otherwise``."""
    split_expr = f"IF(row_id % {TEST_SPLIT_MODULUS} = 0, 'test', 'train')"
    return f"IF({is_labelled}, {split_expr}, '{otherwise}') AS split_name"


def build_regression_terms(numeric_features: dict[str, str], indicators: str) -> str:
    """Build the ``terms`` map from ``numeric_features`` and a 1 for each name in ``indicators``."""
    numeric_entries = ", ".join(
        f"'{name}', double({expr})" for name, expr in numeric_features.items()
    )
    indicator_map = (
        f"map_from_arrays({indicators}, array_repeat(1D, size({indicators})))"
    )
    return f"map_concat(map({numeric_entries}), {indicator_map}) AS terms"


def labels(prefix: str, array_expr: str) -> str:
    """Convert each array element to a feature name of the form ``prefix:element``."""
    return f"transform({array_expr}, label -> '{prefix}:' || label)"
