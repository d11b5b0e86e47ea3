"""Grading policy configuration: category weights and rules for caps, drops and missing scores."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import astuple, dataclass, replace
from enum import Enum
from typing import Any

from chalkline.functions.numeric import TOLERANCE

_SETTING_TYPES = {
    "participation": int | float,
    "score_cap": int | float | None,
    "drop_coursework": bool,
    "skip_missing_tests": bool,
}


class PolicyError(ValueError):
    """Raised when a grading policy is invalid or cannot be applied."""


@dataclass(frozen=True)
class Weights:
    """The weight of each category in a term's grade."""

    participation: float
    coursework: float
    quiz: float
    exam: float
    test: float = 0.0

    def __post_init__(self) -> None:
        weights = astuple(self)
        if min(weights) < 0 or not abs(sum(weights) - 1) <= TOLERANCE:
            raise PolicyError(f"weights must be at least 0 and add up to 1: {self}")


class QuizDropRule(Enum):
    """Rule for when the first quiz of the year is excluded from the grade."""

    LOW_OR_INCOMPLETE = "low_or_incomplete"
    LOW = "low"
    NEVER = "never"


@dataclass(frozen=True)
class Policy:
    """Settings for computing grades from scores. The defaults match the current policy."""

    name: str = "current"
    term1: Weights = Weights(
        participation=0.1, coursework=0.3, quiz=0.2, test=0.3, exam=0.1
    )
    term2: Weights = Weights(participation=0.1, coursework=0.3, quiz=0.5, exam=0.1)
    participation: float = 1.0
    score_cap: float | None = 1.0
    first_quiz_drop: QuizDropRule = QuizDropRule.LOW_OR_INCOMPLETE
    drop_coursework: bool = True
    skip_missing_tests: bool = False

    def __post_init__(self) -> None:
        if self.term2.test:
            raise PolicyError(
                "the second term has no test category; its tests count as quizzes"
            )
        for setting, expected_type in _SETTING_TYPES.items():
            if not isinstance(getattr(self, setting), expected_type):
                raise PolicyError(f"{setting} cannot be {getattr(self, setting)!r}")

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> Policy:
        """Build a policy from parsed JSON, using defaults for omitted settings."""
        try:
            term_weights = {
                t: Weights(**settings[t]) for t in ("term1", "term2") if t in settings
            }
            drop_rule = QuizDropRule(
                settings.get("first_quiz_drop", cls.first_quiz_drop)
            )
            return cls(**{**settings, **term_weights, "first_quiz_drop": drop_rule})
        except (TypeError, ValueError) as error:
            raise PolicyError(str(error)) from error


CURRENT_POLICY = Policy()

# Proposed policies that each change one rule of the current policy.
ALTERNATIVE_POLICIES = (
    replace(
        CURRENT_POLICY,
        name="no_drops",
        first_quiz_drop=QuizDropRule.NEVER,
        drop_coursework=False,
    ),
    replace(CURRENT_POLICY, name="uncapped", score_cap=None),
    replace(CURRENT_POLICY, name="skip_missing_tests", skip_missing_tests=True),
    replace(
        CURRENT_POLICY,
        name="exam_heavy",
        term1=replace(CURRENT_POLICY.term1, coursework=0.2, exam=0.2),
    ),
)
