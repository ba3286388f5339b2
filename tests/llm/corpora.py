"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLUMN_TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "de": "sch ein ung keit ü ach ber tz pf ä lich ver".split(),
    "ru": "ст но ен то на ов ни ра во ко ый ще".split(),
}
# Names that collide with output and intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "size",
        "shard",
        "slot",
        "group",
        "row",
        "key",
        "rank",
        "score",
        "lang_pred",
        "spans",
        "length",
        "offset",
    ),
    *(
        "ids",
        "bucket",
        "label",
        "target",
        "repetitions",
        "fingerprint",
        "count",
        "_salt",
        "_block",
        "_work0",
        "a.b",
    ),
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 345, 6.",
    "Straße  ÉCOLE\u00a0 \u2003 naïve\r\n\r\nİstanbul e\u0301 J\u030c. 日本語 テキスト\u3000 😀 \x00 end ",
    "it's  they'll.'s a,b...c <|endoftext|> \n <|startoftext|>x",
]


def documents(spark, rows, partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, lang, source) tuples; the last two fields are optional."""
    rows = [dict(zip(COLUMN_TYPES, row, strict=False)) for row in rows]
    docs = spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema(COLUMN_TYPES)))
    return docs.withColumn("n_chars", F.length("text").cast("long")).repartition(
        partitions, "doc_id"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


def generate_words(seed: int, count: int, language: str = "en") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_prose(seed: int, count: int, language: str = "en") -> str:
    """Generate `count` words of text, with nine words per sentence and three sentences per line."""
    words = generate_words(seed, count, language)
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, count, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def generate_low_quality_text(seed: int, count: int) -> str:
    """Generate text with one of four defects: all caps, excess symbols, menu-style separators, or repeated words."""
    words = generate_words(seed, count)
    return (
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}###" for word in words),
        " | ".join(words),
        " ".join(word for word in words[:3] for _ in range(count // 3)),
    )[seed % 4]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def has_no_python_udfs(df: DataFrame) -> bool:
    return not any(
        node in get_executed_plan(df) for node in ("EvalPython", "InPandas", "InArrow")
    )
