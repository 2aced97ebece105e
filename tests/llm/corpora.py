"""Helpers for building small test corpora. All text, including the low-quality samples, is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.literals import create_literal_df

SYLLABLES = {
    "north": "th er on an re he in ed nd ha at en es of or nt ea ti to it st io le is ou".split(),
    "south": "ña ci ón que llo za bri gua ez mí ja vo cu pé fa xo yu dú ga mu".split(),
    "east": "пр ст но ка ли во ра ме ду ся жи цы бо гу ча ще".split(),
    "west": "kw zy pf gg ww xq kk vz jh bq yy mk".split(),
}

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "_result _doc _Facts doc row id key label place line start end first count size copy fingerprint score kept "
    "rejected n_words n_lines kept_text kept_bytes contaminated votes node a.b"
).split()

FOOTER = "All rights to this page are reserved by Élan & Sons."
QUESTION = "Which planet of our solar system has the most moons, and how many of them are named?"
BENCHMARK = [
    (9, QUESTION),
    (10, QUESTION[6:]),
    (11, "Zebra 42"),
    (11, "Ünïque"),
    (None, "qq"),
    (12, None),
    (13, "?!"),
]


class Document(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "north"
    source: str | None = "web"


def generate_words(
    rng: random.Random, n_words: int, language: str = "north"
) -> list[str]:
    """Generate ``n_words`` random words in a synthetic language."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_prose(rng: random.Random, n_words: int, language: str = "north") -> str:
    """Generate a text of ``n_words`` words, with ten words per sentence and four sentences per line."""
    words = generate_words(rng, n_words, language)
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 4]) for start in range(0, len(sentences), 4)
    )


def make_edge_case_documents() -> list[Document]:
    """Build normal documents in two languages, plus nulls, blanks, duplicates, repetition, a long text and edge-case ids."""
    rng = random.Random(5)
    original = generate_prose(rng, 600)
    passage = " ".join(generate_words(rng, 70))
    edge_case_texts = [
        *[
            None,
            "",
            " \t\r\n\v\f",
            "\n\n",
            "one",
            "One  two",
            "123 456",
            "É é",
            "a\x00b\xa0c\x1cd e <|endoftext|>",
        ],
        *[
            original,
            original,
            original.upper(),
            original + " more",
            original.replace("\n", " \r\n"),
        ],
        *[
            "a" * 5000,
            "la " * 3000,
            "ab" * 99 + "c",
            "日本語の文" * 90,
            f"{passage} {passage}",
        ],
        generate_prose(rng, 60_000) + f" {passage}\n{FOOTER}\n{QUESTION}",
        *[
            f"{generate_prose(rng, 45)} {passage} {generate_prose(rng, 45)}"
            for _ in range(3)
        ],
        *[
            f"{line}\n{generate_prose(rng, 20)}\n{line}\n"
            for line in (FOOTER, f" {FOOTER}\r", FOOTER.replace("A", "a"))
        ],
        *[
            FOOTER,
            FOOTER.lower(),
            f"é: {QUESTION.upper().replace(' ', ', ')} é",
            "zebra-42 zebra 421 QQ Ünïque",
        ],
    ]
    texts = [(text, "north") for text in edge_case_texts] + [
        (generate_prose(rng, 80), None)
    ]
    texts += [
        (generate_prose(rng, rng.randint(30, 300), lang), lang)
        for lang in ("north", "south") * 30
    ]
    sources = ["web", "web", "web", "books", "Wiki", "émail", None]
    docs = [
        Document(3 * index - 20, *text, sources[index % 7])
        for index, text in enumerate(texts)
    ]
    null_id_docs = [
        Document(None, text) for text in (original, generate_prose(rng, 70), None)
    ]
    duplicate_id_docs = [
        docs[-1],
        docs[23],
        docs[9]._replace(text=generate_prose(rng, 90)),
    ]
    return [*docs, *duplicate_id_docs, *null_id_docs, Document(999, None, None, "void")]


def write_corpus(
    data_dir: Path, docs: list[Document], benchmark_items: list[tuple]
) -> str:
    """Write the ``documents`` and ``benchmark`` tables, adding ``CONFLICTING_COLUMNS`` to both."""
    extra_fields = [(name, pa.string()) for name in CONFLICTING_COLUMNS]
    extra_values = dict.fromkeys(CONFLICTING_COLUMNS, "extra")
    string_fields = [(name, pa.string()) for name in ("text", "lang", "source")]
    schema = pa.schema(
        [("doc_id", pa.int64()), *string_fields, ("n_chars", pa.int64()), *extra_fields]
    )
    (data_dir / "documents.parquet").mkdir()
    for part in range(3):
        rows = [
            {
                **doc._asdict(),
                "n_chars": len(doc.text) if doc.text else None,
                **extra_values,
            }
            for doc in docs[part::3]
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            data_dir / "documents.parquet" / f"{part}.parquet",
        )
    rows = [
        {"item_id": item_id, "text": text, **extra_values}
        for item_id, text in benchmark_items
    ]
    schema = pa.schema([("item_id", pa.int64()), ("text", pa.string()), *extra_fields])
    pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / "benchmark.parquet")
    return str(data_dir)


def read_documents(data_dir: str) -> list[Document]:
    """Read the ``documents`` table from a data directory."""
    table = pq.read_table(f"{data_dir}/documents.parquet").select(Document._fields)
    return [Document(**row) for row in table.to_pylist()]


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return create_literal_df(spark, enumerate(texts), "doc_id bigint, text string")
