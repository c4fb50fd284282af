"""Synthetic documents and simple reference implementations of the operators."""

from __future__ import annotations

import random
from collections import Counter
from functools import cache

import pyarrow as pa
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mailstrata.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from mailstrata.llm.tokenizing import resolve_tokenizer_path

TOKENIZERS = (BYTE_TOKENIZER, WORD_TOKENIZER)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "run digest witness keep_id kept group_size fingerprint component_id id child parent ids task base start length "
    "spans redacted listed_id text_hash lines removed host declared likelihood counts prior language prompt "
    "_key _salt _salts"
).split()

_FRAGMENTS = [
    *"abeSZ19 .,!'_\n\t\r\x0b\x00\x1c\x85\xa0 　́éÉßİΣ²日本😀",
    *(
        "  ",
        " the",
        "ing",
        "'s",
        "'ll",
        "'re",
        "'T",
        ".\n",
        "\n\n",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
    ),
]
tricky_texts = st.lists(st.sampled_from(_FRAGMENTS), max_size=30).map(
    "".join
) | st.text(max_size=30)


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def generate_text(
    seed: int,
    n_words: int,
    syllables: str = "th er on an re he in ed nd ha at en es of or",
) -> str:
    """Generate text from random synthetic words, with occasional line breaks."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [30, 3, 2])[0] for word in words
    ).strip()


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return typical rows plus edge cases: nulls, empty, blank and very long texts, and duplicate texts and rows."""
    typical_rows = [(100 + i, generate_text(i, 20 + 30 * i)) for i in range(12)]
    return typical_rows + [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, "word"),
        (5, "Héllo  wörld <|endoftext|> it's 日本語 😀\x00"),
        (6, generate_text(50, 30_000)),
        (7, "x" * 20_000),
        (8, typical_rows[5][1].replace(" ", "\t ")),
        (-9, typical_rows[7][1]),
        (2**40, typical_rows[7][1]),
        (None, "a row without an id"),
        typical_rows[3],
    ]


def documents(spark, rows, add_conflicting_columns: bool = True):
    """Create a three-partition DataFrame of ``(doc_id, text)`` rows, with extra columns to test name collisions."""
    columns = {"doc_id": pa.array([row[0] for row in rows], pa.int64())}
    columns["text"] = pa.array([row[1] for row in rows], pa.string())
    columns |= {
        name: pa.repeat("extra", len(rows))
        for name in CONFLICTING_COLUMNS
        if add_conflicting_columns
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def get_valid_documents(rows):
    """Drop rows with a null ``doc_id`` and replace null texts with empty strings."""
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def as_tuples(df, *columns):
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=repr
    )


def has_same_rows(df, expected_rows, *columns) -> bool:
    """Assert that ``df`` has exactly the expected rows, in any order. Failures show a sample of the differences."""
    actual = Counter(map(repr, as_tuples(df, *columns)))
    expected = Counter(map(repr, expected_rows))
    assert (
        actual == expected
    ), f"missing {list(expected - actual)[:3]}, unexpected {list(actual - expected)[:3]}"
    return True


def reference_components(nodes, edges) -> dict[int, int]:
    """Map each node ID to the minimum ID in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
