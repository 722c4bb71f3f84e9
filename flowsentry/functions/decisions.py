"""SQL expressions that convert model output (``class_probs``, ``attack_prob``, scores) into predictions."""

from collections.abc import Sequence

from flowsentry.functions.sql import array, literal
from flowsentry.schema import ATTACK_THRESHOLD, CLASSES, GUARD_THRESHOLD, GUARDED_CLASS

IS_PREDICTED_ATTACK = f"(attack_prob >= {literal(ATTACK_THRESHOLD)})"
BINARY_PREDICTION = f"IF({IS_PREDICTED_ATTACK}, 'Attack', 'Normal')"


def argmax(probabilities: str = "class_probs") -> str:
    """Return the zero-based index of the highest probability; ties resolve to the first."""
    return (
        f"CAST(array_position({probabilities}, array_max({probabilities})) - 1 AS INT)"
    )


def thresholded_argmax(
    classes: Sequence[str] = CLASSES, threshold: float = GUARD_THRESHOLD
) -> str:
    """Return the index of the most probable class, excluding ``GUARDED_CLASS`` if it is below ``threshold``."""
    prob_exprs = [f"class_probs[{index}]" for index in range(len(classes))]
    if GUARDED_CLASS in classes:
        guard_idx = classes.index(GUARDED_CLASS)
        prob_exprs[guard_idx] = (
            f"IF({prob_exprs[guard_idx]} >= {literal(threshold)}, {prob_exprs[guard_idx]}, -1F)"
        )
    return argmax(array(prob_exprs))


def class_at(index: str, classes: Sequence[str] = CLASSES) -> str:
    return f"{literal(classes)}[{index}]"


def is_below_threshold(threshold: float | None, score: str = "forest_score") -> str:
    """True if the score is strictly below the threshold; false if either is missing."""
    return (
        "false"
        if threshold is None
        else f"({score} IS NOT NULL AND {score} < {literal(threshold)})"
    )
