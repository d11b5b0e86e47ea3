"""Test the edit-distance join against a brute-force comparison of all pairs."""

from __future__ import annotations

from random import Random

import pytest

from chalkline.operators.fuzzy import LONG_TEXT_THRESHOLD, find_fuzzy_matches
from tests.support.brute_force import edit_distance
from tests.support.tables import make_df_with_schema

LETTERS = "abé\N{GRINNING FACE}"


def add_typos(rng: Random, text: str) -> str:
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *LETTERS]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize(("max_distance", "large_group"), [(2, 1000), (2, 0), (1, 0)])
def test_fuzzy_join_matches_brute_force(spark, max_distance, large_group):
    # Generate synthetic strings with typos around each length boundary of the signatures.
    rng, rows = Random(3), []
    for group in (1, 2):
        lengths = [
            0,
            1,
            2,
            3,
            7,
            12,
            *range(LONG_TEXT_THRESHOLD - 1, LONG_TEXT_THRESHOLD + 3),
        ]
        originals = ["".join(rng.choices(LETTERS, k=length)) for length in lengths]
        texts = sorted({add_typos(rng, text) for text in originals for _ in range(12)})
        rows += [(group, text, rng.random() < 0.5) for text in texts]

    expected = [
        (group, probe, target, distance)
        for group, probe, is_target in rows
        for other_group, target, is_other_target in rows
        if group == other_group and is_other_target and not is_target
        if (distance := edit_distance(probe, target)) <= max_distance
    ]
    texts = make_df_with_schema(
        spark, "class_no int, text string, is_target boolean", rows
    )
    matches_df = find_fuzzy_matches(texts, ["class_no"], max_distance, large_group)
    assert len(expected) > 50
    assert sorted(matches_df.collect()) == sorted(expected)
