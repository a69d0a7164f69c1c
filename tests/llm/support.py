"""Helpers for building small test corpora. All texts are synthetic, generated from random syllables."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, length, lit

from mintmark.execution import create_literal_dataframe

SYLLABLES = {
    "en": ("th", "er", "on", "an", "ing", "sh", "wh", "ly", "ed", "ou", "st", "ble"),
    "fr": ("eau", "é", "oi", "que", "è", "ment", "ç", "aux", "ier", "ê", "pa", "vi"),
    "ru": ("пр", "ов", "ст", "ни", "ая", "же", "ко", "ли", "ю", "да", "ше", "мы"),
}

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "spans start stop anchor shard slot group slice place count word bits row origin text_hash length offset "
    "class_id score lang_pred windows item_ids vector kept before"
).split()


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: object = "x") -> str:
    """Return ``text`` with ``mark`` appended to the words at ``positions``."""
    return " ".join(
        f"{word}{mark}" if position in positions else word
        for position, word in enumerate(text.split())
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) tuples, with extra columns to expose name collisions."""
    padded = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    df = create_literal_dataframe(
        spark, padded, "doc_id long, text string, lang string, source string"
    ).coalesce(num_partitions)
    extra_columns = {name: create_map(lit(name), lit(1)) for name in COLLIDING_COLUMNS}
    return df.withColumns({"n_chars": length("text").cast("long")} | extra_columns)


def make_repetitive_corpus() -> list[tuple[int, str | None]]:
    """Build a shuffled corpus of duplicates, near-duplicates, quoted passages, and periodic and very long texts."""
    base = generate_text("base", 200)
    quote = generate_text("quote", 70, "fr")
    long_text = generate_text("long", 12_000)
    variant = replace_words(base, 100)
    texts = [
        None,
        "",
        " \n\t ",
        "one",
        base,
        variant,
        variant,
        base,
        base.replace(" ", "\n\x0b "),
        f"{base} {base}",
    ]
    texts += [
        f"{generate_text(n, 5 + n)} {quote} {generate_text(-n, n % 7)}"
        for n in range(1, 13)
    ]
    texts += [
        f"{generate_text(12, 17)} {quote}",
        " ".join(base.split()[:49]),
        " ".join(base.split()[:50]),
    ]
    texts += [
        "a " * 400,
        "a " * 60,
        "ab c " * 90,
        "periodic ünïcode " * 7,
        "\x00" * 150,
        "\x00" * 99 + "\x01",
    ]
    texts += [
        long_text,
        replace_words(long_text, *range(0, 12_000, 701)),
        generate_text("own", 60) + " " + generate_text("own", 60),
    ]
    ids = [(index - 5) * 10**15 for index in range(len(texts))]
    rows = list(zip(ids, texts))
    random.Random(0).shuffle(rows)
    return rows
