"""Small synthetic corpora and helpers for the tests."""

import hashlib
import random
import re
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from caseloom.llm.tokenizer import resolve_tokenizer_path
from tests.support import assert_same_rows, collect_dicts

_SYLLABLES = [
    "ba",
    "len",
    "tor",
    "mi",
    "qué",
    "sha",
    "dun",
    "ri",
    "vel",
    "ko",
    "ste",
    "nü",
]
_FUNCTION_WORDS = ["the", "of", "and", "to", "in", "a", "is"]
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "document",
    "Document_2",
    "row",
    "digest",
    "content",
    "keeper",
    "size",
    "kept",
    "quality_score",
    "a.b`c",
]


def generate_words(seed, count):
    rng = random.Random(seed)
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(count)
    ]


def generate_prose(seed, word_count):
    words = generate_words(seed, word_count)
    return " ".join(
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, word_count, 11)
    )


def make_edge_case_rows():
    """Return rows with null, empty, blank and very long texts, null, duplicate and min/max ids, and a duplicate row."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r "),
        (4, "one"),
        (5, generate_prose("long", 40_000)),
        (6, generate_prose("twice", 80)),
        (6, generate_prose("twice", 80)),
        (7, generate_prose("first of seven", 60)),
        (7, generate_prose("second of seven", 60)),
        (None, generate_prose("twice", 80)),
        (None, generate_prose("nameless", 50)),
        (None, None),
        (-(2**63), "x" * 3000),
        (2**63 - 1, "No break and \x00 null, 😀 and 漢字"),
    ]


def make_corpus(spark, rows, partitions=3, clashing=False):
    ids, texts = ([row[index] for row in rows] for index in (0, 1))
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    docs = spark.createDataFrame(table).repartition(partitions)
    return (
        docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
        if clashing
        else docs
    )


def by_id(row):
    return row[0] is None, row[0] or 0


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@cache
def library(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def encode_with_reference_tokenizer(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


def generate_tokenizer_edge_cases(count, max_fragments, seed=0):
    """Generate random strings from fragments that exercise token boundaries, normalization and special tokens."""
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        " ",
        "　",
        " ",
        "\x1c",
        "\x85",
        "'",
        "'s",
    ]
    fragments += [
        "'ll",
        "'RE",
        "a",
        "aaaa",
        "The",
        "ing",
        "İ",
        "ΣΑΣ",
        "é",
        "́",
        "ﬁ",
        "각",
        "漢",
        "かな",
        "😀",
    ]
    fragments += [
        "1",
        "2024",
        "½",
        "!",
        "...",
        "<",
        "|>",
        "<|endoftext|>",
        "<|startoftext|>",
        "࢏",
        "\x00",
        "“",
    ]
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(max_fragments)))
        for _ in range(count)
    ]


def assert_matches_corpus_sql(df, data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        result = connection.sql(sql)
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(collect_dicts(df), expected)
    return expected
