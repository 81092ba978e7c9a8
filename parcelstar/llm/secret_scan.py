"""Secrets in documents: single-part secrets and multipart credentials.

Some secrets give themselves away (an assignment to ``password``, an access
key id, a long hexadecimal run).  Others look harmless alone: an opaque
token, a user name, a service address.  Such weak candidates are reported
only when complementary parts of a credential stand near each other in one
document.  The parts are linked by an interval join: a window over the
part positions of a document whose range frame is the scope, so its work
follows the number of parts, not the number of pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelstar.llm.spans import contains_any, match_spans

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f](?<![0-9a-f]{2})[0-9a-f]{23,}"
# Names may follow an underscore, as in DB_USER.
IDENTITY_NAME = r"""(?:\b|(?<=_))(?i:username|user|login|client_?id|account_?id)["']?"""
IDENTITY = IDENTITY_NAME + r"""\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""
ENDPOINT = r"""\b(?:https?|wss?|ftps?|s3|gs|jdbc:[a-z0-9]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[^\s"'<>|]{4,}"""
# The value of an identity is not the secret that belongs to it.
OPAQUE = (r"[A-Za-z0-9+/_-](?<![A-Za-z0-9+/_-]{2})(?<!" + IDENTITY_NAME + r"""\x20{0,9}[:=]\x20{0,9}["']?.)"""
          r"[A-Za-z0-9+/_-]{31,}={0,2}")
LONG_RUN = r"[A-Za-z0-9+/_-](?<![A-Za-z0-9+/_-]{2})[A-Za-z0-9+/_-]{23}"

BASE_KINDS = ("assign", "access", "hex")
SCOPE_CHARS = 240


def _parts(text: Column, lower: Column, long_run: Column) -> Column:
    """Every credential part: kind, its rank among kinds, role and place."""
    def part(rank: int, kind: str, role: str, pattern: str, where: Column, keep=None) -> Column:
        found = match_spans(text, pattern, where)
        if keep is not None:
            found = F.filter(found, lambda s: keep(s["value"]))
        return F.transform(found, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"),
            F.lit(kind).alias("kind"), F.lit(role).alias("role")))

    mixed = lambda v: v.rlike("[0-9]") & v.rlike("[a-z]") & v.rlike("[A-Z]")
    return F.concat(
        part(0, "assign", "secret", ASSIGN, contains_any(lower, "password", "passwd", "secret", "token", "api"),
             lambda v: F.length(F.regexp_extract(v, ASSIGN, 2)) >= 6),
        part(1, "access", "identity", ACCESS, text.contains("AKIA")),
        part(2, "hex", "secret", HEX, long_run),
        part(3, "identity", "identity", IDENTITY, contains_any(lower, "user", "login", "client", "account")),
        part(4, "endpoint", "endpoint", ENDPOINT, text.contains("://")),
        part(5, "opaque", "secret", OPAQUE, long_run, mixed),
    )


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 scope_chars: int = SCOPE_CHARS) -> DataFrame:
    """Secrets per document, over the whole text.

    Returns ``id_col``, ``findings`` (array of start, rank, end, kind,
    linked), ordered by position.  Positions count code points, ends are
    exclusive.  Kinds ``assign``, ``access`` and ``hex`` are always reported;
    ``identity`` and ``endpoint`` only within ``scope_chars`` of a secret,
    ``opaque`` only within it of an identity or endpoint.  ``linked`` tells
    that a complementary part stands within the scope.

    Every document gives one row; NULL and empty texts have no findings.
    Rows alike in id and text give one row.  Other columns are ignored."""
    key = ["id", "text_hash"]
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), text.alias("text"),
                        F.lower(text).alias("lower"), text.rlike(LONG_RUN).alias("long_run"))
    found = _parts(F.col("text"), F.col("lower"), F.col("long_run"))
    parts = texts.select(*key, F.explode_outer(found).alias("part")).select(*key, "part.*")

    scope = Window.partitionBy(*key).orderBy("start").rangeBetween(-scope_chars, scope_chars)
    near = lambda role: F.coalesce(F.max(F.col("role") == role).over(scope), F.lit(False))
    linked = F.when(F.col("role") == "secret", near("identity") | near("endpoint")).otherwise(near("secret"))
    reported = (F.col("rank") < len(BASE_KINDS)) | F.col("linked")
    finding = F.when(reported, F.struct("start", "rank", "end", "kind", "linked"))
    return (parts.withColumn("linked", linked)
            .groupBy(*key).agg(F.array_sort(F.collect_set(finding)).alias("findings"))
            .select(F.col("id").alias(id_col), "findings"))
