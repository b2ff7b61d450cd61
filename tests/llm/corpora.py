"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from bidyard.runtime import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "  leading and trailing  \n",
    "no break spaces\x1cstay\x85inside words",
    "ÉCOLE İstanbul ΟΔΟΣ é ́lone 漢字かな 🙂🙂 straße",
    "it's they'RE 1234.50 a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|> nul\x00byte",
    "x" * 3000,
]
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = "row doc_key digest size host words start end slot shard path kept place n_words _metadata".split()
_FILE_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})


def generate_words(seed, length, vocabulary=5000):
    """Generate a list of ``length`` pseudo-words."""
    rng = random.Random(seed)
    return [_word(rng.randrange(vocabulary)) for _ in range(length)]


def text(seed, length, vocabulary=5000):
    """Generate a string of ``length`` space-separated pseudo-words."""
    return " ".join(generate_words(seed, length, vocabulary))


def apply_random_edits(words, seed, n_edits, vocabulary=5000):
    """Return a copy of ``words`` with random substitutions, deletions and duplications."""
    rng, edited = random.Random(seed), list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(edited))
        edited[index : index + 1] = rng.choice(
            [generate_words(rng.random(), 1, vocabulary), [], [edited[index]] * 2]
        )
    return edited


def tokenize_words(content):
    """Split text on ASCII whitespace, matching the operators' definition of a word."""
    return re.findall(r"[^\x20\x09-\x0D]+", content or "")


def make_edge_case_rows():
    """Return rows covering edge-case texts, a very long text, a duplicate row, an id with two texts, and null ids."""
    rows = [*enumerate(EDGE_CASE_TEXTS, 900), (950, text("long", 30_000))]
    duplicate_text = text("twice", 70)
    other_text = text("other", 60)
    return [
        *rows,
        (960, duplicate_text),
        (960, duplicate_text),
        (960, other_text),
        (None, duplicate_text),
        (None, text("nameless", 55)),
        (None, None),
    ]


def documents(spark, rows, schema="doc_id long, text string"):
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    df = create_local_dataframe(spark, rows, schema).repartition(3)
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES if name not in df.columns}
    )


def collect_sorted_rows(df, *columns):
    """Collect the rows of ``df`` as tuples in a deterministic order."""
    return in_order(map(tuple, df.select(*columns or df.columns).collect()))


def in_order(rows):
    """Sort rows in a deterministic, null-safe order."""
    return sorted(rows, key=repr)


def write_parquet(path, rows):
    """Write documents to a single Parquet file."""
    table = pa.table(list(zip(*rows, strict=True)) or [[], []], schema=_FILE_SCHEMA)
    for name in [*CONFLICTING_COLUMN_NAMES, "bidyard_shard"]:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)


def find_connected_components(edges):
    """Map each node of an undirected graph to the smallest node in its connected component."""
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return {node: min(members) for node, members in components.items()}


def _word(word_id):
    return "w" + "".join("aeioubdklm"[int(digit)] for digit in str(word_id))
