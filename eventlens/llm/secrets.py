"""Secret scanning: known key formats, and random-looking strings found by their entropy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.storage import save
from eventlens.sources import read_table

#: Known formats in the order in which spans at one place are listed: (kind, pattern, test of a match).
ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FORMATS = [
    ("assign", ASSIGNED, lambda found: F.length(F.regexp_extract(found, ASSIGNED, 2)) >= 12),
    ("access", r"AKIA[A-Z0-9]{14,}", None),
    ("hex", r"[0-9a-f]{16,}", None),
]

#: Character classes of the entropy scan: (kind, pattern of a candidate, bits per character to reach).
CLASSES = [
    ("random_hex", r"[0-9A-Fa-f]{20,}", 2.8),
    ("random_text", r"[A-Za-z0-9+/_=-]{20,}", 3.6),
]
WINDOW = 20
#: Windows of a long candidate are scored in blocks of so many places.
BLOCK = 4096

#: Candidates that are no secrets: placeholders, counters and identifiers in the UUID format.
ALLOWED = r"(?i)example|placeholder|dummy|changeme|your[_-]|x{6}|^[0-9_+=/-]+$|" \
          r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"


def _pieces(kind: str, pattern: str, text: Column) -> Column:
    """The matches of one kind, each with the text between it and the match before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.rlike(pattern), F.struct(F.lit(kind).alias("kind"), found.alias("found"),
                                                F.split(text, pattern, -1).alias("gaps")))


def _matches(docs: DataFrame) -> DataFrame:
    """All matches with their places: id, kind, start, end (exclusive, in characters), found."""
    patterns = [(k, p) for k, p, _ in FORMATS] + [(k, p) for k, p, _ in CLASSES]
    kinds = F.array_compact(F.array(*[_pieces(k, p, F.col("text")) for k, p in patterns]))
    rows = (docs.select("id", F.monotonically_increasing_id().alias("row"), F.explode(kinds).alias("k"))
            .select("id", "row", "k.kind", F.posexplode(F.arrays_zip("k.found", "k.gaps")).alias("at", "m"))
            .where("m.found is not null")
            .select("id", "row", "kind", "at", "m.found", F.length("m.gaps").alias("gap"), F.length("m.found").alias("size")))
    before = Window.partitionBy("row", "kind").orderBy("at")
    end = F.sum(F.col("gap") + F.col("size")).over(before)
    return rows.select("id", "kind", (end - F.col("size")).alias("start"), end.alias("end"), "found").distinct()


def window_entropy(values: DataFrame) -> DataFrame:
    """Highest Shannon entropy, in bits per character, of any ``WINDOW`` characters of each value.

    As the window slides, one character enters and one leaves. Each changes the sum of
    n * log2(n) over the window's character counts n by a step that depends on its own count only;
    running sums of these steps give the entropy at every place. Long values are cut into blocks that
    overlap by ``WINDOW`` - 1 characters, and a digest stands for the value, so what is shuffled grows
    with the length of a value and not with its square.
    """
    keyed = values.select("found", F.unhex(F.sha2("found", 256)).alias("key"))
    starts = F.sequence(F.lit(0), F.greatest(F.length("found") - WINDOW, F.lit(0)), F.lit(BLOCK))
    blocks = (keyed.select("key", "found", F.explode(starts).alias("block"))
              .select("key", "block", F.substring("found", F.col("block") + 1, F.lit(BLOCK + WINDOW - 1)).alias("part")))
    chars = blocks.select("key", "block", F.posexplode(F.split("part", "")).alias("at", "char"))
    same = Window.partitionBy("key", "block", "char").orderBy("at")
    steps = chars.withColumns({"now": F.count("*").over(same.rangeBetween(1 - WINDOW, 0)),
                               "later": F.count("*").over(same.rangeBetween(0, WINDOW - 1))})
    weight = lambda n: n * F.log2(F.greatest(n, F.lit(1)))
    entering = weight(F.col("now")) - weight(F.col("now") - 1)
    leaving = weight(F.col("later")) - weight(F.col("later") - 1)
    order = Window.partitionBy("key", "block").orderBy("at")
    total = F.sum(entering).over(order) - F.coalesce(
        F.sum(leaving).over(order.rowsBetween(Window.unboundedPreceding, -WINDOW)), F.lit(0.0))
    best = (steps.select("key", "at", (F.log2(F.lit(float(WINDOW))) - total / WINDOW).alias("entropy"))
            .where(F.col("at") >= WINDOW - 1).groupBy("key").agg(F.max("entropy").alias("entropy")))
    return keyed.join(best, "key").select("found", "entropy")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per secret: id, kind, start, end (exclusive, in characters) and found.

    Known formats always count. A random-looking string counts if it holds both letters and digits,
    any ``WINDOW`` neighbouring characters reach the entropy of its class, and the allow-list does
    not name it. Kinds may overlap. NULL and empty texts have no secrets. Rows that share an id
    are searched on their own, and what they have in common is reported once.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    matches = save(_matches(texts), "secret-matches")
    known = matches.where(F.coalesce(*[F.when(F.col("kind") == kind, test(F.col("found")) if test else F.lit(True))
                                       for kind, _, test in FORMATS], F.lit(False)))
    mixed = F.col("found").rlike("[0-9]") & F.col("found").rlike("[A-Za-z]") & ~F.col("found").rlike(ALLOWED)
    candidates = matches.where(F.col("kind").isin([k for k, _, _ in CLASSES]) & mixed)
    least = F.coalesce(*[F.when(F.col("kind") == kind, F.lit(bits)) for kind, _, bits in CLASSES])
    scored = candidates.join(window_entropy(candidates.select("found").distinct()), "found")
    return known.unionByName(scored.where(F.col("entropy") >= least).drop("entropy"))


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: numbers of known-format secrets (n_assign, n_access, n_hex), the
    SHA-256 of their spans, and all spans as ``kind:start:end`` by start, then kind."""
    order = [k for k, _, _ in FORMATS] + [k for k, _, _ in CLASSES]
    rank = F.array_position(F.array(*map(F.lit, order)), F.col("kind"))
    named = F.concat_ws(":", "kind", "start", "end")
    base = rank <= len(FORMATS)
    listed = lambda rows: F.concat_ws(",", F.array_sort(F.collect_list(rows)).getField("named"))
    entry = F.struct("start", rank.alias("rank"), named.alias("named"))
    per_doc = find_secrets(docs, id_col, text_col).groupBy("id").agg(
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k, _, _ in FORMATS],
        listed(F.when(base, entry)).alias("base"), listed(entry).alias("spans"))
    ids = docs.select(F.col(id_col).alias("id"))
    return (ids.join(per_doc, "id", "left").na.fill(0).na.fill("", ["base", "spans"])
            .select(F.col("id").alias(id_col), *[f"n_{k}" for k, _, _ in FORMATS],
                    F.sha2("base", 256).alias("base_sha256"), "spans"))


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of the whole ``documents`` table."""
    return secret_report(read_table(spark, folder, "documents"))
