"""Small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.odd_lake import arrow_table, make_df

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "Two words",
    "1234 !!! 56",
    "nul\x00 inside\x00\x00 and no-break\xa0space too\x1f\x85",
    "İstanbul ΟΔΟΣ Straße café ́x 😀 漢字かな it's 'll",
    "<|endoftext|> a<|startoftext|>b",
    "x" * 20_000,
    "again " * 9_000,
]


def make_documents_df(spark, texts, partitions: int = 3):
    return make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)).repartition(partitions)


def random_words(
    count: int, seed: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def random_text(rng: random.Random, vocabulary: list[str], num_words: int) -> str:
    return " ".join(rng.choices(vocabulary, k=num_words))


def ascii_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def shingles(words: list[str], width: int) -> set[tuple[str, ...]]:
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def read_corpus_table(corpus: str, name: str) -> list[dict]:
    return pq.read_table(Path(corpus, f"{name}.parquet")).to_pylist()


def write_corpus(folder: Path, texts: list[str | None]) -> str:
    """Write a corpus with every table derived from ``texts`` and return its path."""
    docs = [(n, text, "aa" if n % 4 else None) for n, text in enumerate(texts)]
    tables = {
        "documents": (f"{DOCUMENTS_SCHEMA}, lang STRING", docs),
        "labels": (
            "doc_id BIGINT, toxic BIGINT",
            [(n, (0, 1, None)[n % 3]) for n in range(len(texts))],
        ),
        "benchmark": ("item_id BIGINT, text STRING", list(enumerate(texts[:6]))),
        "conversations": (
            "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
            [
                (n % 2, n, ("user", "assistant", None)[n % 3], text)
                for n, text in enumerate(texts * 5)
            ],
        ),
    }
    for name, table in tables.items():
        pq.write_table(arrow_table(*table), folder / f"{name}.parquet")
    vectors = pa.array(
        [[len(text), 1] if text else None for text in texts], pa.list_(pa.float32())
    )
    embeddings = pa.table(
        {"vec_id": pa.array(range(len(texts)), pa.int64()), "embedding": vectors}
    )
    pq.write_table(embeddings, folder / "embeddings.parquet")
    return str(folder)
