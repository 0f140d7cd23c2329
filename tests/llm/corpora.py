"""Small synthetic text corpora for tests."""

import os
import random

import pyarrow as pa

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "label draw score row root hash group host slice fingerprint ids id vector shard".split()


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_text(seed, num_words=60):
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *[f"'extra' AS {name}" for name in CONFLICTING_COLUMNS])


def to_binary_array(texts):
    return pa.array([text.encode() for text in texts], pa.binary())


EDGE_CASE_ROWS = [
    (1001, None),
    (1002, ""),
    (1003, " \t\n"),
    (1004, "Ünï cödé İ. 🏠 \x00 <|endoftext|> é"),
    (1005, generate_text("long", 70_000)),
    (1006, "x" * 20_000),
    (1007, generate_text("twice")),
    (1007, generate_text("twice")),
    (None, generate_text("nameless")),
]
