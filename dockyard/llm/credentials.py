"""Leaked credentials in documents, in Spark SQL alone.

Some forms are secrets by themselves: an assignment to a password or key, an access key, a
long hex string. Others mean little alone: a login, an address of a service, a bare random
token, the user and the password inside an address. Credentials have several parts, so a weak part is reported where the parts that
complete it lie within the same scope: an interval join of identifiers, secrets and
endpoints along the text, made by one sweep per direction, never by pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockyard.sources.tables import read_table

#: Characters that may lie between the parts of one credential.
SCOPE = 300

#: Characters of base64 and of its form for URLs.
_TOKEN = "[A-Za-z0-9+/_-]"
#: A bare token: 40 characters of base64, or 20 and more of either form, padding included, that look
#: random. Words and paths seldom go from lower to upper case or between letters and digits.
_RANDOM = (
    r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
    rf"|(?<![A-Za-z0-9+/=_-])(?!AKIA[A-Z0-9]{{16,}}+(?![a-z+/_-]))(?={_TOKEN}{{20}})"
    rf"(?=(?:{_TOKEN}*?(?:[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z]))){{4}}){_TOKEN}++={{0,2}}(?!=)"
)

#: Kind, role, whether it counts alone, and pattern, in the order in which equal starts are listed.
KINDS = [
    ("assign", "secret", True, r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    ("access", "identifier", True, r"AKIA[A-Z0-9]{16,}"),
    ("hex", "secret", True, r"[0-9a-f]{24,}"),
    ("login", "identifier", False, r"""(?i:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""),
    ("endpoint", "endpoint", False, r"""(?i:https?|wss?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+"""),
    ("random", "secret", False, _RANDOM),
    # User and password inside an address are found together; _inside_address cuts them out.
    ("url_user", "identifier", False, r"""://[^\s/?#:@"'<>]+:[^\s/?#"'<>]+@"""),
    ("url_password", "secret", False, None),
]
#: Where the parts of an address begin in KINDS.
ADDRESS = 6
BASE = [k for k, _, alone, _ in KINDS if alone]
#: Shortest value of an assignment that counts. Shorter ones still use up their text.
SHORTEST_VALUE = 6


def _parts(text: Column) -> Column:
    """Per kind found in ``text``, its matches and the characters between them."""
    found = []
    for i, (_, _, _, pattern) in enumerate(KINDS):
        if pattern is None:
            continue
        regex = F.lit(pattern)
        matches = F.regexp_extract_all(text, regex, F.lit(0))
        gaps = F.transform(F.split(text, pattern), F.char_length)
        found.append(F.when(text.rlike(pattern), F.struct(F.lit(i).alias("_kind"), F.arrays_zip(gaps.alias("gap"), matches.alias("value")).alias("_found"))))
    return F.filter(F.array(*found), lambda x: x.isNotNull())


def _inside_address(placed: DataFrame) -> DataFrame:
    """``placed`` with the user and the password, as parts of their own, in place of ``://user:password@``."""
    value, start, end = F.col("_value"), F.col("_start"), F.col("_end")
    colon = F.locate(":", value, 4)

    def part(kind: Column, value: Column, start: Column, end: Column) -> Column:
        return F.struct(kind.cast("int").alias("_kind"), value.alias("_value"), start.cast("long").alias("_start"), end.cast("long").alias("_end"))

    user = part(F.lit(ADDRESS), F.substring(value, F.lit(4), colon - 4), start + 3, start + colon - 1)
    password = part(F.lit(ADDRESS + 1), F.substring(value, colon + 1, F.char_length(value) - colon - 1), start + colon, end - 1)
    both = F.when((F.col("_kind") == ADDRESS) & value.isNotNull(), F.array(user, password)).otherwise(F.array(part(F.col("_kind"), value, start, end)))
    others = [c for c in placed.columns if c not in ("_kind", "_value", "_start", "_end")]
    return placed.select(*others, F.inline(both))


def _near(role: str, forward: Window, backward: Window, scope: int) -> Column:
    """Whether a part of ``role`` begins or ends within ``scope`` characters of the row."""
    before = F.max(F.when(F.col("_role") == role, F.col("_end"))).over(forward)
    after = F.min(F.when(F.col("_role") == role, F.col("_start"))).over(backward)
    near = F.coalesce(F.col("_start") - before <= scope, F.lit(False)) | F.coalesce(after - F.col("_end") <= scope, F.lit(False))
    return near | (F.col("_role") == role)


def credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """``id_col`` and ``found``: the credentials of every row's text, by start and kind.

    Each has ``start`` and ``end`` in characters (end exclusive), ``kind`` and ``value``.
    An identifier that is weak needs a secret in its scope, a weak secret an identifier, an
    endpoint both. Matches of one kind never overlap; those of different kinds may. Rows
    without any, NULL and empty texts have an empty list; rows that repeat an id are
    searched each on their own.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("_row"), F.col(id_col), F.coalesce(text_col, F.lit("")).alias("_text")
    )
    kinds = rows.select("_row", id_col, F.inline_outer(_parts(F.col("_text"))))
    parts = kinds.select("_row", id_col, "_kind", F.posexplode_outer("_found").alias("_nth", "_p"))
    in_turn = Window.partitionBy("_row", "_kind").orderBy("_nth")
    parts = parts.withColumn("_end", F.sum(F.col("_p.gap") + F.coalesce(F.char_length("_p.value"), F.lit(0))).over(in_turn))
    value = F.col("_p.value")
    too_short = (F.col("_kind") == 0) & (F.char_length(F.regexp_extract(value, KINDS[0][3], 1)) < SHORTEST_VALUE)
    # Past the last match only a gap is left; the row stays to stand for its document.
    void = value.isNull() | too_short
    role = F.element_at(F.array(*[F.lit(r) for _, r, _, _ in KINDS]), F.col("_kind") + 1)
    ends = F.col("_end"), F.col("_end") - F.char_length(value)
    placed = _inside_address(parts.select("_row", id_col, "_kind", value.alias("_value"), ends[0], ends[1].alias("_start"), void.alias("_void")))
    placed = placed.withColumn("_role", F.when(~F.col("_void"), role))
    sides = [
        Window.partitionBy("_row").orderBy(F.col("_start").asc_nulls_first(), "_kind").rowsBetween(Window.unboundedPreceding, -1),
        Window.partitionBy("_row").orderBy(F.col("_start").desc_nulls_last(), F.col("_kind").desc()).rowsBetween(Window.unboundedPreceding, -1),
    ]
    identifier, secret = (_near(r, *sides, scope) for r in ("identifier", "secret"))
    linked = placed.withColumn("_whole", identifier & secret)
    counts = F.col("_role").isNotNull() & (F.col("_kind").isin([i for i, k in enumerate(KINDS) if k[2]]) | F.col("_whole"))
    names = F.element_at(F.array(*[F.lit(k) for k, _, _, _ in KINDS]), F.col("_kind") + 1)
    span = F.struct(
        F.col("_start").alias("start"), F.col("_kind").alias("place"), F.col("_end").alias("end"), names.alias("kind"), F.col("_value").alias("value")
    )
    listed = linked.groupBy("_row", id_col).agg(F.sort_array(F.collect_list(F.when(counts, span))).alias("_found"))
    return listed.select(id_col, F.transform("_found", lambda s: s.dropFields("place")).alias("found"))


def _of_kinds(kinds: list[str]) -> Column:
    return F.filter("found", lambda s: s["kind"].isin(kinds))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds credentials: counts of the certain kinds, and all spans."""
    found = credentials(read_table(spark, tables_dir, "documents"))
    counts = [F.size(_of_kinds([k])).cast("long").alias(f"n_{k}") for k in BASE]
    base = _of_kinds(BASE)
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
