"""Secrets in texts, with weak candidates confirmed by what stands near them.

Strong formats are always reported: assignments to a password-like name, cloud
access ids, and long hexadecimal strings. A credential often comes in parts,
none of which means much alone: an account identifier, a random-looking value,
an endpoint. Such weak parts are reported only when complementary parts stand
within ``SCOPE`` characters: an identifier needs a secret, a value needs an
identifier or an endpoint, and an endpoint needs both an identifier and a secret.

Texts are scanned once for all formats. The parts found are then joined by text
and by interval of SCOPE characters, so texts never travel and a text full of
candidates is compared only within neighbouring intervals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import materialize

SCOPE = 200
IDENTIFIER, SECRET, ENDPOINT = "identifier", "secret", "endpoint"


@dataclass(frozen=True)
class Format:
    """One kind of span: its pattern, the group whose length counts, and the least length."""

    kind: str
    role: str
    pattern: str
    group: int
    least: int
    strong: bool = True


FORMATS = [
    Format(
        "assign",
        SECRET,
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Format("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", 0, 20),
    Format("hex", SECRET, r"[0-9a-f]{24,}", 0, 24),
    Format(
        "account", IDENTIFIER, r"""(?i:client|account|user|access)[_-]?(?i:id|name|key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{3,}""", 0, 0, False
    ),
    # A value mixes cases and digits, as words and plain numbers do not.
    Format(
        "value", SECRET, r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]{0,40}[0-9])(?=[a-z0-9+/_-]{0,40}[A-Z])(?=[A-Z0-9+/_-]{0,40}[a-z])[A-Za-z0-9+/_-]{32,}={0,2}", 0, 0, False
    ),
    Format("endpoint", ENDPOINT, r"""(?:https?|postgres|postgresql|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]+""", 0, 0, False),
]
ORDER = {f.kind: i for i, f in enumerate(FORMATS)}


def _pieces(text: Column, f: Format) -> Column:
    """For each match in order, the characters since the previous one, its length, and whether it is long enough."""
    pattern = F.lit(f.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    counted = F.regexp_extract_all(text, pattern, F.lit(f.group)) if f.group else found
    between = F.transform(F.split(text, f.pattern, -1), lambda x: F.length(x))
    pieces = F.transform(
        F.arrays_zip(F.transform(found, lambda x: F.length(x)).alias("length"), F.transform(counted, lambda x: F.length(x)).alias("counted"), F.slice(between, 1, F.size(found)).alias("gap")),
        lambda x: F.struct(x["gap"].alias("gap"), x["length"].alias("length"), (x["counted"] >= f.least).alias("passes")),
    )
    none = F.array().cast("array<struct<gap:int,length:int,passes:boolean>>")
    return F.when(text.rlike(f.pattern), pieces).otherwise(none)


def _placed(scanned: DataFrame) -> DataFrame:
    """``(row_no, kind, start, end)`` of every match that passes its length check."""
    parts = None
    for f in FORMATS:
        own = scanned.filter(F.size(f.kind) > 0).select("row_no", F.lit(f.kind).alias("kind"), F.posexplode(f.kind).alias("i", "piece"))
        parts = own if parts is None else parts.unionByName(own)
    so_far = Window.partitionBy("row_no", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("piece.gap") + F.col("piece.length")).over(so_far)
    placed = parts.withColumn("end", end).filter("piece.passes")
    return placed.select("row_no", "kind", (F.col("end") - F.col("piece.length")).alias("start"), "end")


def _linked(parts: DataFrame) -> DataFrame:
    """The weak parts whose complementary parts stand near."""
    role = F.element_at(F.create_map(*[F.lit(x) for f in FORMATS for x in (f.kind, f.role)]), F.col("kind"))
    strong = F.col("kind").isin([f.kind for f in FORMATS if f.strong])
    parts = parts.withColumn("role", role).withColumn("strong", strong)
    interval = F.floor(F.col("start") / SCOPE)
    weak = parts.filter("not strong").withColumn("interval", F.explode(F.sequence(interval - 1, interval + 1)))
    near = parts.select(
        "row_no", interval.alias("interval"), F.col("role").alias("near_role"), F.col("start").alias("near_start"),
        F.col("end").alias("near_end"), F.col("strong").alias("near_strong"),
    )
    met = weak.join(near, ["row_no", "interval"]).filter(F.abs(F.col("start") - F.col("near_start")) <= SCOPE)
    overlaps = (F.col("near_start") < F.col("end")) & (F.col("start") < F.col("near_end"))

    def has(role: str) -> Column:
        return F.max((F.col("near_role") == role) & ~overlaps)

    found = met.groupBy("row_no", "kind", "role", "start", "end").agg(
        has(IDENTIFIER).alias("identifier"), has(SECRET).alias("secret"), has(ENDPOINT).alias("endpoint"), F.max(F.col("near_strong") & overlaps).alias("known")
    )
    complete = (
        F.when(F.col("role") == IDENTIFIER, F.col("secret"))
        .when(F.col("role") == SECRET, F.col("identifier") | F.col("endpoint"))
        .otherwise(F.col("identifier") & F.col("secret"))
    )
    return found.filter(complete & ~F.col("known")).select("row_no", "kind", "start", "end")


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, spans)``, one row per row of ``documents``.

    ``spans`` lists (start, position of the kind in FORMATS, kind, end) in that order, in
    code points with the end exclusive. Strong spans may overlap those of another
    kind; weak ones that overlap a strong span are left out. Null and empty texts
    have no spans. Other columns are ignored and repeated rows get a row each.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    scanned = documents.select(F.col(id_column).alias("id"), *[_pieces(text, f).alias(f.kind) for f in FORMATS])
    scanned = materialize(scanned.withColumn("row_no", F.monotonically_increasing_id()), "secret-scan")
    parts = materialize(_placed(scanned), "secret-parts")
    strong = parts.filter(F.col("kind").isin([f.kind for f in FORMATS if f.strong]))
    order = F.element_at(F.create_map(*[F.lit(x) for k, i in ORDER.items() for x in (k, i)]), F.col("kind"))
    span = F.struct(F.col("start").cast("int").alias("start"), order.alias("rank"), "kind", F.col("end").cast("int").alias("end"))
    spans = strong.unionByName(_linked(parts)).groupBy("row_no").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    joined = scanned.select("id", "row_no").join(spans, "row_no", "left")
    return joined.select(F.col("id").alias(id_column), F.coalesce("spans", none).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
