"""Small synthetic corpora and brute-force reference implementations for operator tests."""

import random
import re
from itertools import combinations

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ka lo mi ne ru sa te vo zu bé dñ öl an er in".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "One",
    "ONE",
    "É é\x00 \U0001f600\u00a0x",
    "a\x0bb\x0cc\x1cd",
]

# Names that the operators use for their own intermediate and result columns.
CONFLICTING_COLUMN_NAMES = """
    node digest label count key leaf row rank tile side start spans score kept epoch draw n_tokens
    host shape template copies held_out redacted version scope vector document
""".split()


def generate_text(seed, num_words):
    """Generate text from synthetic words, where short words recur most often."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def mutate_text(text, seed, num_changes):
    """Replace ``num_changes`` randomly chosen words with new ones."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), num_changes):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def table(spark, schema, rows, add_conflicting_columns=True):
    """Create a DataFrame with up to three partitions.

    By default, add any missing ``CONFLICTING_COLUMN_NAMES`` to expose column name collisions.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in spark_schema.names
    }
    return df.coalesce(3).withColumns(extra_columns if add_conflicting_columns else {})


def create_documents_df(spark, rows):
    return table(spark, "doc_id BIGINT, text STRING", rows)


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def brute_force_components(ids, is_linked):
    """Map each ID to the smallest ID in its connected component by checking all pairs."""
    components = {node: {node} for node in ids}
    for a, b in combinations(ids, 2):
        if components[a] is not components[b] and is_linked(a, b):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
