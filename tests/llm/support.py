"""Small synthetic corpora and reference helpers shared by the corpus tests."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import create_temp_dir
from tillstream.llm.corpus import DOC_KEY, select_keyed_text

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "pages": pa.schema({"page_id": pa.int64(), "url": pa.string()}),
}
# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "doc variant start end count size spans kept score position term node shard bucket host name "
    "quality copies _match _match0 _key_hash"
).split()


def table(name, rows):
    """Build an Arrow table from tuples, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def create_test_df(spark, rows, name="documents"):
    """Create a multi-partition DataFrame with a placeholder column for each name in ``CONFLICTING_COLUMNS``."""
    extra_columns = {column: F.lit("extra") for column in CONFLICTING_COLUMNS}
    return (
        spark.createDataFrame(table(name, rows))
        .repartition(3)
        .withColumns(extra_columns)
    )


def create_corpus(spark, **tables):
    """Write all corpus tables to a new temporary directory and return its path. Omitted tables are empty."""
    corpus_dir = create_temp_dir(spark)
    for name in SCHEMAS:
        pq.write_table(
            table(name, tables.get(name, ())), f"{corpus_dir}/{name}.parquet"
        )
    return corpus_dir


def read_parquet_rows(corpus_dir, name, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{corpus_dir}/{name}.parquet", columns=[*columns]
        ).to_pylist()
    ]


def collect_results(df, *columns):
    """Collect ``columns`` as sorted tuples, asserting that the remaining conflicting columns are unchanged."""
    result = df.toArrow()
    assert len(set(result.column_names)) == result.num_columns
    for name in set(CONFLICTING_COLUMNS) - set(columns):
        assert set(result[name].to_pylist()) <= {"extra"}, name
    return sorted(zip(*(result[name].to_pylist() for name in columns)), key=repr)


def sort_expected(rows):
    return sorted(rows, key=repr)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").encode().lower().decode()


def sha256(data):
    return hashlib.sha256(
        data if isinstance(data, bytes) else data.encode()
    ).hexdigest()


def positions_to_spans(positions):
    """Merge consecutive positions into half-open spans."""
    starts = sorted(p for p in positions if p - 1 not in positions)
    ends = sorted(p for p in positions if p + 1 not in positions)
    return [{"start": start, "end": end + 1} for start, end in zip(starts, ends)]


def sort_in_corpus_order(spark, rows):
    """Return the distinct ``(doc_id, text)`` pairs, sorted by document key."""
    sorted_rows = (
        select_keyed_text(create_test_df(spark, rows), "doc_id")
        .distinct()
        .orderBy(*DOC_KEY)
        .collect()
    )
    ids = [row.doc_id for row in sorted_rows]
    assert ids == sorted(ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    return [(row.doc_id, row.text) for row in sorted_rows]


def find_repeated_positions(sequences, width):
    """For each sequence, yield the positions covered by a window that already occurred in it or an earlier one."""
    seen = set()
    for sequence in sequences:
        positions = set()
        for start in range(len(sequence) - width + 1):
            if (window := tuple(sequence[start : start + width])) in seen:
                positions.update(range(start, start + width))
            seen.add(window)
        yield positions


def generate_text(rng, n_words, vocabulary=5000):
    return " ".join(
        f"{'wWé語'[(word_id := rng.randrange(vocabulary)) % 4]}{word_id}"
        for _ in range(n_words)
    )


def make_near_duplicate(rng, text, n_edits):
    """Return a near-duplicate of ``text`` with words randomly replaced, inserted or deleted."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randrange(2)] = [
            generate_text(rng, 1)
        ] * rng.randrange(2)
    return " ".join(tokens)


def generate_edge_case_documents(seed=0):
    """Generate ``(doc_id, text)`` pairs with duplicate texts, rows and IDs, shared passages, nulls and long texts."""
    rng = random.Random(seed)
    passages = [
        "\n".join(
            generate_text(rng, rng.randrange(3, 15)) for _ in range(rng.randrange(1, 8))
        )
        for _ in range(8)
    ]
    texts = [
        "\n".join(
            (
                rng.choice(passages)
                if rng.random() < 0.4
                else generate_text(rng, rng.randrange(30))
            )
            for _ in range(4)
        )
        for _ in range(60)
    ]
    texts += [
        make_near_duplicate(rng, rng.choice(texts[:6]), rng.randrange(4))
        for _ in range(50)
    ]
    texts += [generate_text(rng, 120, vocabulary=2) for _ in range(4)]
    texts += [
        None,
        "",
        " \t\r\n",
        "one",
        "ONE",
        "\0" * 300,
        "ab" * 4000,
        "same\n" * 6000,
        "é É x\x0b\x0cy\x1fz",
    ]
    texts += [texts[0].replace(" ", " \t").replace("\n", "\n \n"), f"  {texts[1]}\n"]
    texts += [
        "\n".join(
            [
                *(generate_text(rng, 10) for _ in range(4000)),
                passages[0],
                passages[1],
                passages[0],
            ]
        )
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    unrelated_row = (900, generate_text(rng, 90))
    null_id_rows = [(None, rows[30][1]), (None, passages[2]), (None, None)]
    return [
        *rows,
        rows[3],
        rows[3],
        unrelated_row,
        unrelated_row,
        (7, rows[20][1]),
        *null_id_rows,
    ]
