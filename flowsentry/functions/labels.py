"""SQL expressions for labels, classes and capture file names."""

from flowsentry.functions.sql import is_in, literal
from flowsentry.schema import (
    BASELINE_DAY,
    NORMAL_LABEL,
    RARE_LABELS,
    WEB_CLASS,
    WEB_LABELS,
)

DAY_SECTION = "substring_index(source_file, '.', 1)"
ON_BASELINE_DAY = f"startswith(source_file, {literal(BASELINE_DAY)})"


def is_normal(label: str = "label") -> str:
    return f"({label} = {literal(NORMAL_LABEL)})"


def is_attack(label: str = "label") -> str:
    return f"({label} <> {literal(NORMAL_LABEL)})"


def is_baseline(label: str = "label") -> str:
    """True for normal flows from the baseline day, which the detectors are trained on."""
    return f"({is_normal(label)} AND {ON_BASELINE_DAY})"


def to_binary_label(label: str = "label") -> str:
    """Map a label to the binary model's target: 'Normal' or 'Attack'."""
    return f"IF({is_normal(label)}, 'Normal', 'Attack')"


def to_multiclass_label(label: str = "label") -> str:
    """Map a label to the attack-type model's target: web labels are merged and rare labels become null."""
    return (
        f"CASE WHEN {is_in(label, WEB_LABELS)} THEN {literal(WEB_CLASS)} "
        f"WHEN NOT {is_in(label, RARE_LABELS)} THEN {label} END"
    )


def to_display_label(class_name: str) -> str:
    """Map a class name to the label shown to analysts."""
    return f"IF({is_normal(class_name)}, 'Normal', {class_name})"
