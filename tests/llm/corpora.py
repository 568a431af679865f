"""Small corpora covering common edge cases. All texts and credentials are synthetic."""

import random
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "fingerprint",
    "host",
    "kept",
    "n_words",
    "score",
    "spans",
    "run",
    "start",
    "row",
    "_other0",
    "a.b",
    "part",
    "words",
    "good",
    "size",
    "group",
    "weight",
    "copies",
    "found",
)
QUESTION = "Mia buys 4 kg of pears at the market and then gives Tom half of what is left in the basket after lunch."


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    syllables = ("ta", "ro", "min", "sel", "ku", "dé", "ver", "on", "pli", "sto")
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_documents() -> list[tuple]:
    """Return edge-case rows of ``doc_id``, ``text``, ``lang`` and ``source``."""
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "one",
        "Two WORDS",
        generate_prose(1, 40_000),
        "x" * 60_000,
        "語" * 5_000,
        generate_prose(2, 600),
        generate_prose(2, 600).upper().replace("É", "é"),
        generate_prose(2, 600) + " more",
        "a\u00a0 b\u2003\nc\x1c d\x85 e\x00f \u0301g İ ǰ J\u030c ſecret=abcdefg 😀 they're I'll 3.5, 1,000.",
        "before<|endoftext|> after  <|startoftext|>\n\n<|endoftext|><|endof",
        "same line\nsame line\n\n \nsame line\r\nsame line",
        "a b c d e " * 8,
        f"😀 {generate_prose(3, 30)} API_KEY : 'abc.def=' token=token: abcdefgh AKIA{'Z9' * 9} {'0f' * 12} {generate_prose(4, 30)}",
        f"{generate_prose(5, 50)} {QUESTION} {generate_prose(6, 50)}",
        "MIT\nLicense; the mit-license mit mit license, APACHE_LICENSE émit license general public licensed",
    ]
    rows = [(10 * i, text, "en", "a.example") for i, text in enumerate(texts)]
    return [
        *rows,
        *[(500, generate_prose(7, 80), "en", "b.example")] * 3,
        (500, generate_prose(8, 80), None, None),
        (None, generate_prose(9, 80), "fr", None),
        (None, generate_prose(2, 600), "fr", ""),
        (None, None, None, None),
        (-(2**63), generate_prose(10, 80), "de", "b.example"),
        (2**63 - 1, generate_prose(11, 80), "de", "b.example"),
    ]


def _write_parquet(
    output_dir: Path, name: str, schema: dict[str, pa.DataType], rows: list[tuple]
) -> None:
    columns = {
        name: pa.array(values, schema[name])
        for name, values in zip(schema, zip(*rows), strict=True)
    }
    pq.write_table(
        pa.table(columns | dict.fromkeys(CONFLICTING_COLUMNS, ["extra"] * len(rows))),
        output_dir / f"{name}.parquet",
    )


def write_edge_case_corpus(output_dir: Path) -> str:
    int64, string = pa.int64(), pa.string()
    documents = [
        (*row, row[1] and len(row[1]) or 0) for row in make_edge_case_documents()
    ]
    _write_parquet(
        output_dir,
        "documents",
        dict(doc_id=int64, text=string, lang=string, source=string, n_chars=int64),
        documents,
    )
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, None),
        (3, ""),
        (4, "one"),
        (None, generate_prose(12, 30)),
    ]
    _write_parquet(output_dir, "benchmark", dict(item_id=int64, text=string), items)
    labels = [
        (0, 0),
        (10, 0),
        (50, 1),
        (80, 1),
        (80, 0),
        (90, None),
        (None, 1),
        (500, 1),
        (500, 1),
        (7, 1),
        (140, 9),
    ]
    labels = [(*row, (1, 0, None)[i % 3]) for i, row in enumerate(labels)]
    _write_parquet(
        output_dir,
        "labels",
        dict(doc_id=int64, quality=pa.int32(), toxic=pa.int32()),
        labels,
    )
    pages = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>Hi"),
        (None, "u", "<p>Hi"),
        (3, "u", "<p>a b c" * 30_000),
    ]
    _write_parquet(
        output_dir, "pages", dict(page_id=int64, url=string, html=string), pages
    )
    return str(output_dir)


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples, without Spark."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*[table[column].to_pylist() for column in columns], strict=True))


def read_sorted_texts(data_dir: str) -> list[tuple]:
    """Return ``(doc_id, text)`` pairs sorted by ascending ID, nulls last. Null texts become empty strings."""
    rows = [
        (doc_id, text or "")
        for doc_id, text in stored(data_dir, "documents", "doc_id", "text")
    ]
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1].encode()))


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))
