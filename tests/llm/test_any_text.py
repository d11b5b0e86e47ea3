"""Property-based tests that the result for any text is independent of the rest of its batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from chalkline.llm import near_duplicates, quality_rules
from chalkline.llm.benchmark_index import (
    BenchmarkIndex,
    MatchConfig,
    ShardedWeights,
    find_best_passages,
)
from chalkline.llm.extraction import extract_page_text
from chalkline.llm.factorization import FactorizationMachine
from chalkline.llm.language import LanguageModels
from chalkline.llm.lattice import PieceTrie
from chalkline.llm.lexicon import Lexicon
from chalkline.llm.markup import Page
from chalkline.llm.piece_codec import PieceCodec
from chalkline.llm.text_classifier import TextClassifier
from chalkline.llm.token_counts import Transducer, scan
from chalkline.llm.toxicity import TermHasher, ToxicityModel

MARKUP_TOKENS = (
    "< > </ / <p> </p> <div> </div> <td> <li> <h1> <a href> <br> <!-- <script> &# ' = x"
)


@pytest.fixture(scope="module")
def functions(vocabulary) -> list:
    rng = np.random.default_rng(0)
    fm_model = FactorizationMachine(
        np.zeros(1), rng.normal(size=64), rng.normal(size=(64, 2))
    )
    probabilities = rng.random((vocabulary.size, 2))
    transducer = Transducer(vocabulary)
    weights = ShardedWeights(0, [].__getitem__)
    index = BenchmarkIndex(
        pa.array([1]), pa.array(["a b a a b a"]), MatchConfig(), weights
    )
    lexicon = Lexicon(rng.random((2, 2, 1 << 18), np.float32))
    return [
        lambda texts: find_best_passages(texts, [index], weights),
        PieceCodec(vocabulary).encode,
        TextClassifier(lexicon, rng.normal(size=15)).log_odds,
        quality_rules.text_counts,
        LanguageModels(PieceTrie(vocabulary), ("aa", "bb"), probabilities).predict,
        lambda texts: pa.array(scan(transducer, texts)),
        near_duplicates.simhashes,
        ToxicityModel(TermHasher(bits=6), fm_model).scores,
    ]


@settings(max_examples=60)
@given(st.lists(st.text() | st.text("ab \n"), min_size=1, max_size=4))
@example([""])
@example([" ", "a b a", "a b a", "a b a a b a"])
def test_batched_results_match_single_text_results(functions, texts):
    for function in functions:
        expected = [function(pa.array([text]))[0].as_py() for text in texts]
        assert function(pa.array(["before", *texts])[1:]).to_pylist() == expected


@settings(max_examples=300)
@given(
    st.lists(st.sampled_from(MARKUP_TOKENS.split()) | st.text(max_size=3), max_size=40)
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    text = extract_page_text(Page("".join(fragments), host=0), template={})
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )
