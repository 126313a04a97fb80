"""Language identification that fuses text, declared language, address and host evidence by Bayes' rule."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.llm.storage import stored
from eventloom.llm.texts import chunks, flat
from eventloom.llm.workers import released

BUCKETS = 1 << 13
#: ASCII letters in lower case and all bytes of other scripts carry evidence; the rest separates words.
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = 32
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
#: The two-letter codes of ISO 639-1, with the withdrawn ones that pages still use.
TWO_LETTERS = """
    aa ab ae af ak am an ar as av ay az ba be bg bh bi bm bn bo br bs ca ce ch co cr cs cu cv cy da de dv dz ee el en eo es et eu
    fa ff fi fj fo fr fy ga gd gl gn gu gv ha he hi ho hr ht hu hy hz ia id ie ig ii ik in io is it iu iw ja ji jv jw ka kg ki kj
    kk kl km kn ko kr ks ku kv kw ky la lb lg li ln lo lt lu lv mg mh mi mk ml mn mo mr ms mt my na nb nd ne ng nl nn no nr nv ny
    oc oj om or os pa pi pl ps pt qu rm rn ro ru rw sa sc sd se sg sh si sk sl sm sn so sq sr ss st su sv sw ta te tg th ti tk tl
    tn to tr ts tt tw ty ug uk ur uz ve vi vo wa wo xh yi yo za zh zu""".split()
#: Three letters name a language too, save those for no, several or unknown languages and for private use.
THREE_LETTERS = "^(?!mis|mul|und|zxx|q[a-t])[a-z]{3}$"


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every byte trigram that holds a letter, and its row; none spans two rows."""
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    x = _FOLD[data]
    key = (x[:-2] << 16) | (x[1:-1] << 8) | x[2:]
    use = key != 0x202020
    for end in offsets[1:-1]:
        use[max(0, end - 2):end] = False
    at = np.flatnonzero(use)
    bucket = ((key[at] * np.uint32(2654435761)) >> np.uint32(32 - 13)).astype(np.int64)
    return bucket, np.searchsorted(offsets, at, "right") - 1


def _trigram_counts(rows: DataFrame) -> DataFrame:
    """How often each trigram bucket occurs in all texts of each declared language."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            coded = batch["declared"].dictionary_encode()
            names, code = coded.dictionary.to_pylist(), coded.indices.fill_null(-1).to_numpy(zero_copy_only=False)
            data, offsets = flat(batch["text"])
            for a, b in chunks(offsets):
                bucket, row = _trigrams(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                label = code[a + row]
                for k in np.unique(label[label >= 0]):
                    seen = np.bincount(bucket[label == k], minlength=BUCKETS)
                    totals[names[k]] = totals.get(names[k], 0) + seen
        for name, seen in totals.items():
            held = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(held), pa.string()), pa.array(held), pa.array(seen[held])],
                                             ["language", "bucket", "n"])
    return rows.mapInArrow(released(emit), "language string, bucket long, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n"))


def _text_scores(rows: DataFrame, model: np.ndarray) -> DataFrame:
    """Adds ``letters`` (trigrams seen) and ``likelihoods`` (log, one per language) and drops the text."""
    sent = rows.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in rows.columns if c != "text"]

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = sent.value
        for batch in batches:
            data, offsets = flat(batch["text"])
            sums, seen = np.zeros((batch.num_rows, weights.shape[1])), np.zeros(batch.num_rows, np.int64)
            for a, b in chunks(offsets):
                bucket, row = _trigrams(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                seen[a:b] = np.bincount(row, minlength=b - a)
                for k in range(weights.shape[1]):
                    sums[a:b, k] = np.bincount(row, weights[bucket, k], minlength=b - a)
            lists = pa.ListArray.from_arrays(np.arange(0, sums.size + 1, weights.shape[1], dtype=np.int32), sums.ravel())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(seen), lists], [*kept, "letters", "likelihoods"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return rows.mapInArrow(released(emit), f"{fields}, letters long, likelihoods array<double>")


def _best(scores: str) -> Column:
    """Index of the largest score, the first of equal ones."""
    return -F.expr(f"array_max(transform({scores}, (x, k) -> struct(x, -k))).col2")


def _shares(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Per key, how many rows the text alone gives to each language."""
    return rows.groupBy(key).agg(F.array(*[F.sum((F.col("told") == k).cast("double")) for k in range(size)]).alias(f"{key}_seen"))


def identify_languages(pages: DataFrame, least: float = 0.5, strength: float = 20.0) -> DataFrame:
    """The language of each text with its posterior probability.

    Evidence, multiplied by Bayes' rule:

    - the text: byte trigrams against counts over all texts of each declared language;
    - ``declared``, the language that markup or metadata names, weighted by how often that
      declaration comes with each language in the corpus;
    - ``host``: the share of each language on the host, smoothed towards its address suffix (the part
      behind the last dot), which is smoothed towards the whole corpus. ``strength`` is the weight of
      the wider level in rows.

    Needs ``id``, ``text``, ``declared`` and ``host``. Languages are all declared ones with a valid code
    (``TWO_LETTERS``, ``THREE_LETTERS``), however few rows declare them; regions behind it are ignored. Returns ``id``, ``language``,
    ``confidence``, ``text_language`` and ``accepted``, one row per row of ``pages``. Texts without
    letters, null and empty ones too, get no language and are not accepted; others are from a confidence
    of ``least`` on. Ties go to the language first in the alphabet.
    """
    rows = pages.select("id", "text", F.lower(F.substring_index(F.translate(F.trim("declared"), "_", "-"), "-", 1)).alias("declared"),
                        F.lower(F.coalesce("host", F.lit(""))).alias("host"))
    valid = F.col("declared").isin(TWO_LETTERS) | F.col("declared").rlike(THREE_LETTERS)
    languages = sorted(r["declared"] for r in rows.filter(valid).select("declared").distinct().collect())
    schema = f"id {pages.schema['id'].dataType.simpleString()}, language string, confidence double, text_language string, accepted boolean"
    if not languages:
        return rows.select("id", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"),
                           F.lit(None).cast("string").alias("text_language"), F.lit(False).alias("accepted")).to(
                               pages.sparkSession.createDataFrame([], schema).schema)
    size = len(languages)
    counts = _trigram_counts(rows.filter(F.col("declared").isin(languages)))
    model = np.full((BUCKETS, size), 0.5)
    for r in counts.toPandas().itertuples():
        model[r.bucket, languages.index(r.language)] += r.n
    # A byte lies in three trigrams, so each counts a third.
    scored = _text_scores(rows, np.log(model / model.sum(axis=0)) / 3)
    scored = stored(scored.withColumn("told", F.when(F.col("letters") > 0, _best("likelihoods")))
              .withColumn("suffix", F.when(F.col("host").contains("."), F.substring_index("host", ".", -1)).otherwise("")), "scores")

    told = scored.filter("told is not null")
    whole = np.zeros(size)
    for r in told.groupBy("told").count().collect():
        whole[r["told"]] = r["count"]
    prior = (whole + 1) / (whole.sum() + size)

    def blend(seen: str, wide: str) -> Column:
        total = f"aggregate({seen}, 0D, (a, b) -> a + b)"
        return F.expr(f"transform({wide}, (p, k) -> ({seen}[k] + {float(strength)}D * p) / ({total} + {float(strength)}D))")

    suffixes = (_shares(told, "suffix", size).withColumn("corpus", F.array(*map(F.lit, prior.tolist())))
                .select("suffix", blend("suffix_seen", "corpus").alias("suffix_prior")))
    hosts = _shares(told.withColumn("of", F.struct("host", "suffix")), "of", size).select("of.host", "of.suffix", "of_seen")
    hosts = hosts.join(suffixes, "suffix").select("host", blend("of_seen", "suffix_prior").alias("prior"))
    declared = _shares(told, "declared", size).select(
        F.col("declared").alias("said"), F.expr("transform(declared_seen, (n, k) -> n + 1D)").alias("said_seen"))

    joined = (scored.join(hosts, "host", "left").join(declared, F.col("declared") == F.col("said"), "left")
              .withColumn("prior", F.coalesce("prior", F.array(*map(F.lit, prior.tolist()))))
              .withColumn("corpus", F.array(*map(F.lit, (whole + size).tolist()))))
    joined = joined.withColumn("scores", F.expr(
        "transform(likelihoods, (x, k) -> x + ln(prior[k]) + coalesce(ln(said_seen[k] / corpus[k]), 0D))"))
    joined = joined.withColumn("confidence", F.expr(
        "1D / aggregate(scores, 0D, (a, x) -> a + exp(x - array_max(scores)))")).withColumn("best", _best("scores"))
    name = F.array(*map(F.lit, languages))
    clear = F.col("letters") > 0
    return joined.select(
        "id", F.when(clear, F.get(name, F.col("best"))).alias("language"), F.when(clear, F.col("confidence")).otherwise(0.0).alias("confidence"),
        F.get(name, F.col("told")).alias("text_language"), (clear & (F.col("confidence") >= least)).alias("accepted"))
