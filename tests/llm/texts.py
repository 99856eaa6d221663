"""Small synthetic corpora for tests."""

import random

import pyarrow as pa

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü va we xi yo zu".split()
_FUNCTION_WORDS = "the of and to in a is".split()

# Null, empty, blank, single word, unusual whitespace and letters, control characters, non-BMP characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "Word",
    "ÉCOLE İß a b \x1c c\x85d",
    "nul \0 ▁ byte\x7f",
    "😀 文字 𝒳" * 40,
]


def prose(seed: int, words: int = 200) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) + rng.choice(
            [""] * 12 + [",", ".", ".\n"]
        )

    return " ".join(generate_word() for _ in range(words)).replace("\n ", "\n").strip()


def table(spark, schema: dict, records):
    columns = list(zip(*records)) or [[] for _ in schema]
    return spark.createDataFrame(
        pa.table([list(column) for column in columns], schema=pa.schema(schema))
    )


def documents(spark, texts, ids=None):
    """Create a documents DataFrame, assigning sequential IDs from 0 unless `ids` is given."""
    ids = range(len(texts)) if ids is None else ids
    records = [
        (ids[i], text, None, f"source{i % 7}", len(text or ""))
        for i, text in enumerate(texts)
    ]
    int_type, string_type = pa.int64(), pa.string()
    schema = {
        "doc_id": int_type,
        "text": string_type,
        "lang": string_type,
        "source": string_type,
        "n_chars": int_type,
    }
    return table(spark, schema, records)


def collect_by_id(df) -> dict:
    return {row[0]: row for row in df.collect()}
