"""Synthetic documents for the corpus tests."""

import random

import pyarrow as pa

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()
# Synthetic toxic terms; none is a real word.
TOXIC_WORDS = ["xorblat", "xorblats", "quenx", "jyxxer"]


def words(seed, num_words):
    """Generate `num_words` random words, skewed so that a few occur frequently."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 3, 3])))
        for _ in range(num_words)
    ]


def generate_prose(seed, num_words=80):
    """Generate random sentences, up to three per line."""
    tokens = words(seed, num_words)
    sentences = [
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def generate_toxic_prose(seed, num_words=80):
    """Generate prose with a few `TOXIC_WORDS` inserted at random positions."""
    rng = random.Random(seed)
    tokens = generate_prose(seed, num_words).split(" ")
    for _ in range(4):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(TOXIC_WORDS))
    return " ".join(tokens)


LONG_TEXT = generate_prose("long", 200_000)
# Null and duplicate ids, duplicate rows, and texts that are null, empty, blank, unusual or larger than one batch.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (
        9004,
        "ÄÖ İ ſ \u212a  😀\u00a0 x\u2003 \u0085 it's 12.5%, \0 中文。 <|endoftext|>e\u0301 ",
    ),
    (9005, "x" * 3000),
    (9006, LONG_TEXT),
    (9007, generate_prose(9007)),
    (9007, generate_prose(9007)),
    (9008, generate_prose(9008)),
    (9008, generate_prose(-9008.5)),
    (None, generate_prose("no id")),
    (None, None),
    (-5, "one"),
]
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "score row text_key key count length ids piece label class tile digest copy threshold hits _salt".split()


def create_documents_df(spark, rows, num_partitions=3):
    """Create a DataFrame from (id, text) rows, adding a nullable language column and `CONFLICTING_COLUMNS`."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.array(
            [["en", "de", None][(row[0] or 0) % 3] for row in rows], pa.string()
        ),
        **{
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(num_partitions)


def collect_ids_and_texts(df):
    """Collect the (id, text) pairs from `df`, ordered by `sort_rows`."""
    return sort_rows(map(tuple, df.select("doc_id", "text").collect()))


def sort_rows(rows):
    """Sort `rows` deterministically, even if they contain None."""
    return sorted(rows, key=repr)
