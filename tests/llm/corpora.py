"""Helpers for building small synthetic test corpora."""

import random

from tests.support import make_df

# Possible caller column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "count",
    "hash",
    "gram",
    "size",
    "start",
    "spans",
    "term",
    "score",
    "label",
    "shard",
    "join_salt",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "X",
    "É é\xa0ß İ ǅ K",
    "é É\xa0ß İ ǅ K",
    "12 ... 34",
    "nul\0byte \x1c\x85 \uffff",
    "日本語のテキスト 🙂🙂 한국어",
    "w" * 5000,
    "la " * 700,
    "la " * 300,
]


def words(rng, count, vocabulary=10**6):
    """Return a list of ``count`` random words."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def mutate_words(rng, original, num_edits):
    """Return a copy of the word list with random substitutions, deletions and duplications."""
    result = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(result))
        result[pos : pos + 1] = rng.choice([words(rng, 1), [], [result[pos]] * 2])
    return result


def assign_doc_ids(texts, seed=0):
    """Key the texts by random document ids that are large, unordered and possibly negative."""
    return dict(
        zip(random.Random(seed).sample(range(-(2**40), 2**40), len(texts)), texts)
    )


def make_long_text(seed=0):
    """Generate a text that exceeds the number of bytes a task processes per slice."""
    return " ".join(word * 4 for word in words(random.Random(seed), 80_000))


def make_dirty_docs_df(spark, texts):
    """Build a DataFrame from texts by id, adding conflicting columns, a duplicate row, a duplicate id and a null id."""
    rows = list(texts.items())
    if non_empty := [row for row in rows if row[1]]:
        rows += [
            non_empty[0],
            (non_empty[-1][0], None),
            (non_empty[-1][0], ""),
            (None, non_empty[0][1]),
        ]
    schema = {
        "doc_id": "bigint",
        "text": "string",
        **dict.fromkeys(CONFLICTING_COLUMNS, "string"),
    }
    return make_df(
        spark, [(*row, *CONFLICTING_COLUMNS[:-1], None) for row in rows], **schema
    ).repartition(5)
