"""Quality rules for documents: counts of words, symbols and repeats, and perplexity bands.

Spark counts in how many documents each sequence of four characters stands, over the whole
corpus. The counts give a language model with modified Kneser-Ney smoothing, which grows
with the corpus and is never held whole in one place: each portion of the documents gets
the sequences it contains, as sorted arrays. A sequence's count leaves out one document,
the one being judged, so a text can't vouch for itself. A document whose perplexity lies
outside the band of its language is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from simlake.io import materialize

# Characters are UTF-16 units, so a sequence of four fits in 64 bits.
ORDER, UNIT_BITS = 4, 16
# Numbers, and codes from their first digit on: they say nothing about how a text reads and
# count as one character.
CODES = re.compile(r"\d\w*")
SYMBOLS = "#*$%&|<>"
WINDOW = 8
# Documents of a file that are scored together, and sequences that a task holds before it sums them.
PORTION, HELD = 8192, 4_000_000
# Half width of a language's band: so many median deviations of log perplexity, at least
# MIN_WIDTH. Perplexity scatters more in short texts, so their band is wider: by the factor
# sqrt(1 + SCATTER / characters).
DEVIATIONS, MIN_WIDTH, SCATTER = 3.5, 0.04, 5000


def sequences(text: str) -> np.ndarray:
    """The sequences of four characters that end at each character, sorted."""
    units = np.concatenate([np.zeros(ORDER - 1, np.int64), np.frombuffer(CODES.sub("0", text).encode("utf-16-le"), np.uint16)])
    n = len(units) - ORDER + 1
    return np.sort(sum(units[i : i + n] << UNIT_BITS * (ORDER - 1 - i) for i in range(ORDER)))


def count_sequences(documents: DataFrame) -> DataFrame:
    """In how many documents of each ``portion`` a ``sequence`` stands: ``n``. A pair may
    come in several rows, whose counts add up."""
    def total(portion: int, held: list[np.ndarray]) -> pa.RecordBatch:
        sequence, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_pydict({"portion": np.full(len(n), portion), "sequence": sequence, "n": n})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, current = [], 0, None
        for batch in batches:
            for portion, text in zip(batch["portion"].to_numpy(), batch["text"], strict=True):
                if held and (portion != current or size > HELD):
                    yield total(current, held)
                    held, size = [], 0
                current, found = portion, sequences(text.as_py())
                held.append(found[np.diff(found, prepend=~found[:1]) != 0])
                size += len(held[-1])
        if held:
            yield total(current, held)

    return documents.where("text != ''").select("portion", "text").mapInArrow(count, "portion long, sequence long, n long")


def discount(counts: DataFrame) -> Column:
    """What modified Kneser-Ney smoothing takes from a count ``n``, given all counts."""
    of = [max(1, x) for x in counts.agg(*(F.count_if(F.col("n") == i) for i in range(1, 5))).first()]
    y = of[0] / (of[0] + 2 * of[1])
    one, two, more = (min(max(i - (i + 1) * y * of[i] / of[i - 1], 0.05), 0.95 * i) for i in (1, 2, 3))
    return F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)


def log_probabilities(counts: DataFrame) -> DataFrame:
    """Log probability of the last character of every ``sequence``, given those before it.

    ``counts`` has each sequence once with its count ``n``, which may be 0. Shorter sequences
    count the different characters that stand before them in sequences with a count.
    """
    orders = [counts]
    for order in range(ORDER - 1, 0, -1):
        end = F.col("sequence").bitwiseAND((1 << UNIT_BITS * order) - 1)
        orders.insert(0, materialize(orders[0].groupBy(end.alias("sequence")).agg(F.count_if(F.col("n") > 0).alias("n"))))
    below = None
    for order, known in enumerate(orders):
        context = Window.partitionBy(F.shiftrightunsigned("sequence", UNIT_BITS))  # at most 2**16 rows each
        taken = known.withColumn("taken", discount(known)).withColumn("total", F.sum("n").over(context)).withColumn("left", F.sum("taken").over(context))
        if order:
            end = F.col("sequence").bitwiseAND((1 << UNIT_BITS * order) - 1)
            taken = taken.withColumn("end", end).join(below.select(F.col("sequence").alias("end"), F.col("p").alias("shorter")), "end")
        else:
            taken = taken.withColumn("shorter", F.lit(2.0**-UNIT_BITS))
        p = F.when(F.col("total") == 0, F.col("shorter")).otherwise((F.col("n") - F.col("taken") + F.col("left") * F.col("shorter")) / F.col("total"))
        below = taken.select("sequence", p.alias("p"))
    return below.select("sequence", F.ln("p").alias("log_p"))


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of eight words that occur twice or more, first one included."""
    ids = {w: i for i, w in enumerate(dict.fromkeys(words))}
    rank = np.fromiter(map(ids.__getitem__, words), np.int64, len(words))
    if len(words) <= WINDOW or len(ids) == len(words):
        return 0
    for step in (1, 2, 4):  # equal ranks mean equal runs of 2, 4 and then 8 words
        different, rank = np.unique(rank[:-step] * len(words) + rank[step:], return_inverse=True)
        if len(different) == len(rank):
            return 0
    change = np.zeros(len(words) + 1, np.int64)
    repeats = np.flatnonzero(np.bincount(rank)[rank] > 1)
    change[repeats] += 1
    np.add.at(change, repeats + WINDOW, -1)
    return int((np.cumsum(change) > 0).sum())


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and repeated words of a text."""
    data = text.encode()
    words = data.split()  # bytes split at ASCII white space only
    lines = [line for line in data.split(b"\n") if line.strip()]
    spaces = sum(map(text.count, " \t\n\r\x0b\x0c"))
    return len(words), len(text) - spaces, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words)


COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_perplexity double"
NAMES = [part.split()[0] for part in COUNTS.split(", ")]


def measure(documents: DataFrame) -> DataFrame:
    """Add the counts, ``log_perplexity`` under the model of all other documents, and
    ``base_failed``: under 20 words, or over 30 % of the words in repeated windows.

    ``documents`` must be read from Parquet files, as the place in its file tells which
    portion a row belongs to; store other tables first. Needs ``text``; null texts have no
    words, and they and empty texts have log perplexity 0. Columns of the added names are
    replaced.
    """
    kept = documents.drop(*NAMES, "base_failed")
    portion = F.xxhash64("_metadata.file_path", F.floor(F.col("_metadata.row_index") / PORTION))
    counts = materialize(count_sequences(documents.select(portion.alias("portion"), "text")))
    others = materialize(counts.groupBy("sequence").agg((F.sum("n") - 1).alias("n")))
    model = counts.select("portion", "sequence").join(log_probabilities(others), "sequence")
    row = kept.select(portion.alias("portion"), F.struct(*kept.columns).alias("row"))
    # Each portion's model comes first, in order of its sequences, then its documents.
    both = model.unionByName(row, allowMissingColumns=True).repartition("portion").sortWithinPartitions("portion", F.asc_nulls_last("sequence"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, known, log_p = None, [], []
        for batch in batches:
            portions = batch["portion"].to_numpy()
            cuts = [0, *np.flatnonzero(np.diff(portions)) + 1, len(portions)]
            for start, end in pairwise(cuts):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if portions[start] != current:
                    current, known, log_p = portions[start], [], []
                n = len(part) - part["sequence"].null_count
                if n:
                    known.append(part["sequence"][:n].to_numpy())
                    log_p.append(part["log_p"][:n].to_numpy())
                if n == len(part):
                    continue
                if len(known) > 1:
                    known, log_p = [np.concatenate(known)], [np.concatenate(log_p)]
                rows, found = part["row"][n:], []
                for text in rows.field("text"):
                    text = text.as_py() or ""
                    score = -float(log_p[0][np.searchsorted(known[0], sequences(text))].mean()) if text else 0.0
                    found.append((*text_counts(text), score))
                yield pa.RecordBatch.from_arrays([rows, *map(pa.array, zip(*found, strict=True))], ["row", *NAMES])

    schema = StructType().add("row", kept.schema)
    for field in StructType.fromDDL(COUNTS):
        schema.add(field)
    measured = both.mapInArrow(find, schema).select("row.*", *NAMES)
    return measured.withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))


def judge(measured: DataFrame, deviations: float = DEVIATIONS) -> DataFrame:
    """Add ``kept`` to the result of ``measure``: not failed, and the log perplexity inside
    the band of the document's language, around the median of its documents that pass.

    ``measured`` is read several times and is best a stored table; it needs no texts, only
    ``lang`` and what was measured. A null language is one of its own.
    """
    language = F.coalesce("lang", F.lit(""))
    passed = measured.where("not base_failed").select(language.alias("language"), F.col("log_perplexity").alias("value"))
    middle = materialize(passed.groupBy("language").agg(F.percentile_approx("value", 0.5, 10_000).alias("middle")))
    off = passed.join(middle, "language").select("language", "middle", F.abs(F.col("value") - F.col("middle")).alias("off"))
    width = F.greatest(F.percentile_approx("off", 0.5, 10_000) * deviations, F.lit(MIN_WIDTH))
    # Stored, so that Spark knows the size of this small table and need not shuffle the documents.
    bands = materialize(off.groupBy("language", "middle").agg(width.alias("width")))
    scatter = F.sqrt(1 + SCATTER / F.greatest("word_chars", F.lit(1)))
    within = F.abs(F.col("log_perplexity") - F.col("band.middle")) <= F.col("band.width") * scatter
    rows = measured.drop("kept").alias("m").join(bands.select("language", F.struct("middle", "width").alias("band")), F.coalesce("m.lang", F.lit("")) == F.col("language"), "left")
    return rows.select("m.*", (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept"))
