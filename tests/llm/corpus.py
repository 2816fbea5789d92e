"""Synthetic text and edge-case rows shared by the corpus operator tests."""

import random
import re
import string
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "a anchor block component count coverage ids item kept length measures n_words offset row"
    " row_key rule score seed size source spans start verdict words"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    """Lowercase ASCII letters only, then split on ASCII whitespace."""
    return split_words((text or "").translate(_ASCII_LOWER))


def generate_words(count, seed):
    """Generate random words that are effectively unique to the seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices("ghijklmnopqrstuvwéü", k=7)) for _ in range(count)]


def generate_prose(count, seed):
    """Generate ``count`` words of text, with ten words per sentence and three sentences per line."""
    sentence_endings = {9: ". ", 19: ". ", 29: ".\n"}
    words = generate_words(count, seed)
    text = "".join(
        word + sentence_endings.get(i % 30, " ") for i, word in enumerate(words)
    )
    return text.rstrip(". \n") + "."


def make_edge_case_rows(first_id=9000):
    """Build rows covering null, empty, blank and long text, null or duplicate ids, and duplicates."""
    duplicate_text = generate_prose(70, "odd")
    texts = [
        None,
        "",
        " \t\n\r\v\f ",
        "one",
        "x" * 100_000,
        generate_prose(30_000, "long"),
    ]
    texts.append("Zwölf É 😀 a\tb\vc\fd\r\ne\x00f ﻿g")
    rows = list(enumerate(texts, first_id))
    duplicate_id = first_id + len(texts)
    rows += [
        (duplicate_id, duplicate_text),
        (duplicate_id, duplicate_text),
        (duplicate_id, generate_prose(55, "same id")),
    ]
    return [
        *rows,
        (None, duplicate_text),
        (None, None),
        (-(2**63), "least id"),
        (2**63 - 1, duplicate_text),
    ]


def with_clashing_columns(df):
    """Add a constant column for each name in :data:`CLASHING_NAMES`."""
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("other")))


def make_documents_df(spark, rows):
    """Create a multi-partition ``(doc_id, text)`` DataFrame with clashing columns added."""
    return with_clashing_columns(make_df(spark, rows, DOCS_SCHEMA).repartition(3))


def read_sample_rows(sample_dir, table, *columns):
    """Read the given columns of a sample table as a list of tuples."""
    arrow_table = pq.read_table(
        Path(sample_dir, f"{table}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def collect_multiset(df, *columns):
    """Collect the rows of a DataFrame as a multiset of tuples."""
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def uses_python_worker(df):
    """Return whether the physical plan contains an operator that needs a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InPandas|InArrow|ExistingRDD", plan))
