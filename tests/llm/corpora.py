"""Small synthetic text corpora that cover edge cases."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

Doc = tuple[int | None, str | None]

# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = (
    "key_id key_hash row copies salt start stop spans score it toxic size target taken epoch "
    "fingerprint component_id n_words shard position step end edits a.b".split()
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int) -> str:
    syllables = "ka lo mi ne su ta ré ßu ño vi the an".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[], ["zzz"], ["zzz", words[index]]])
    return " ".join(words)


def generate_edge_case_corpus(seed: int = 0) -> list[Doc]:
    """Generate duplicate texts, IDs and rows, shared passages, nulls, periodic and long texts."""
    rng = random.Random(seed)
    passage = generate_text(rng, 90)
    original = generate_text(rng, 400)
    long_text = generate_text(rng, 200_000)
    texts = [None, None, "", " \t\n", "one", "Two WORDS\x0b", "\x00 \U0001f600 " * 150]
    texts += ["ab " * 3000, "z" * 2000, f"{passage} and again {passage}"]
    texts += [f"{long_text} {passage}", long_text[500_000:503_000]]
    texts += [original] * 3 + [
        apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(25)
    ]
    texts += [
        f"{generate_text(rng, n)}\n{passage}  {generate_text(rng, 40 - n)}"
        for n in range(40)
    ]
    texts += [generate_text(rng, rng.randint(1, 200)) for _ in range(60)]
    docs: list[Doc] = list(enumerate(texts, start=-3))
    duplicate_doc = (900, generate_text(rng, 120))
    null_id_doc = (None, generate_text(rng, 120))
    return [
        *docs,
        duplicate_doc,
        duplicate_doc,
        (900, generate_text(rng, 80)),
        null_id_doc,
        (None, original),
        (None, None),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit("extra") for name in CLASHING_NAMES}
    return df.withColumns(
        {**extra_columns, "notes": F.create_map(F.lit("kind"), F.lit("extra"))}
    )


def documents(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    return with_clashing_columns(make_df(spark, "doc_id long, text string", docs))
