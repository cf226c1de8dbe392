"""Small synthetic test corpora, generated from random syllables."""

import random

import pyarrow.parquet as pq

SYLLABLES = "ka lo mi ne su ta ri vo bé ßa ñu Ze 語".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One",
    "two words",
    "two words",
    "\x00",
    "🙂 🙂 🙂",
    "x" * 5_000,
    "ha " * 400,
]


def generate_text(rng, n_words, syllables=SYLLABLES):
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split(" ")
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = [generate_text(rng, 1)]
    return " ".join(words)


def make_corpus_with_duplicates(seed, n_originals=40):
    """Generate ``(doc_id, text)`` rows with duplicates, near-duplicate chains, shared passages, boilerplate and edge cases."""
    rng = random.Random(seed)
    boilerplate = generate_text(rng, 9)
    passage = generate_text(rng, 60)
    texts = [
        generate_text(rng, rng.choice([3, 20, 80, 400])) for _ in range(n_originals)
    ]
    for _ in range(3 * n_originals):
        texts.append(
            apply_random_edits(rng, rng.choice(texts), rng.choice([0, 1, 1, 2, 5]))
        )
    texts += [
        apply_random_edits(rng, passage, rng.randint(0, 2)) for _ in range(n_originals)
    ]
    texts += [
        f"{generate_text(rng, 15)}\n{boilerplate}\n{generate_text(rng, 15)}"
        for _ in range(2 * n_originals)
    ]
    texts += [
        f"{generate_text(rng, 120)}\t{passage}  {generate_text(rng, 5)} {passage}"
        for _ in range(5)
    ]
    texts += 2 * EDGE_CASE_TEXTS
    ids = rng.sample(range(-50, 10_000), len(texts) - 1) + [2**62]
    return list(zip(ids, texts))


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)


def read_sample_rows(data_dir, table, *columns):
    """Read the given columns of a sample table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
