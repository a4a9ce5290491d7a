"""URL rules as native column expressions: parts, download policy, file types, signed-link
expiry and redaction.

URLs are split the way a standard URL parser splits them (scheme, then ``//authority``, path,
``?query``, ``#fragment``) with regular expressions, so every rule stays inside whole-stage
code generation and no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.text import col_of, strip

# Hosts attachment downloads may reach by default.
DEFAULT_ALLOWED_HOSTS = ("files.claimdocs.example", "docs-bucket.objects.example",
                         "api.fieldapp.example")

# Host names never fetched: the local machine and cloud metadata services.
BLOCKED_HOSTS = ("localhost", "metadata.google.internal", "metadata.aws.internal")

# File extensions a transfer may store.
ALLOWED_EXTENSIONS = ("pdf", "xml", "txt", "csv", "json", "html", "htm", "xls", "xlsx", "doc",
                      "docx", "esx", "jpg", "jpeg", "png", "gif", "bmp", "tiff", "tif", "webp",
                      "mov", "mp4")

# Content types a transfer may store (the media type before any parameters, lower case).
ALLOWED_CONTENT_TYPES = (
    "application/pdf", "application/xml", "text/xml", "text/plain", "application/msword",
    "application/vnd.openxmlformats-officedocument.wordprocessingml.document",
    "application/vnd.ms-excel",
    "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet",
    "image/jpeg", "image/png", "image/gif", "image/bmp", "image/tiff", "image/webp",
    "video/quicktime", "video/mp4",
)

# Known extension -> content type pairings; a known extension must carry one of its types.
EXTENSION_CONTENT_TYPES = {
    "pdf": ("application/pdf",),
    "xml": ("application/xml", "text/xml"),
    "txt": ("text/plain",),
    "doc": ("application/msword",),
    "docx": ("application/vnd.openxmlformats-officedocument.wordprocessingml.document",),
    "xls": ("application/vnd.ms-excel",),
    "xlsx": ("application/vnd.openxmlformats-officedocument.spreadsheetml.sheet",),
    "jpg": ("image/jpeg",),
    "jpeg": ("image/jpeg",),
    "png": ("image/png",),
    "gif": ("image/gif",),
    "bmp": ("image/bmp",),
    "tiff": ("image/tiff",),
    "tif": ("image/tiff",),
    "webp": ("image/webp",),
    "mov": ("video/quicktime",),
    "mp4": ("video/mp4",),
}

# Query parameters whose values are secrets (names compared case-insensitively).
SENSITIVE_PARAMS = ("sig", "signature", "sv", "se", "st", "sp", "sr", "spr", "x-amz-signature",
                    "x-amz-credential", "x-amz-security-token", "token", "access_token",
                    "api_key", "apikey", "key", "secret", "password", "pwd", "auth",
                    "authorization")

# Secrets in free text, by the form they are written in: (pattern, replacement).
SECRET_FORMS = (
    # Authorization headers
    (r"(?i)\b(bearer)\s+[\w.~+/-]{8,}=*", "$1 [REDACTED]"),
    (r"""(?i)(\bauthorization["']?\s*[:=]\s*["']?basic)\s+[\w+/-]+=*""", "$1 [REDACTED]"),
    # signed tokens of three base64url parts, the first a JSON object
    (r"\beyJ[\w-]+\.[\w-]+\.[\w-]*", "[REDACTED]"),
    # the password in scheme://user:password@host
    (r"(://[^\s/:@]+:)[^\s/@]+@", "$1[REDACTED]@"),
    # name=value for each sensitive parameter, also outside URLs
    (rf"""(?i)(?<![a-z0-9])({"|".join(SENSITIVE_PARAMS)})=[^\s&"']+""", "$1=[REDACTED]"),
    # "name": "value" and name: value, for names that are never ordinary words before a colon
    (r"""(?i)\b(password|pwd|secret|api[_-]?key|access_token)(["']?\s*:\s*["']?)[^\s"',}]+""", "$1$2[REDACTED]"),
)

_SCHEME = r"^([A-Za-z][A-Za-z0-9+.\-]*):"
_IPV4_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"^{_IPV4_OCTET}(\.{_IPV4_OCTET}){{3}}$"


def _rest_after_scheme(url: Column) -> Column:
    return F.when(url.rlike(_SCHEME), F.regexp_replace(url, _SCHEME, "")).otherwise(url)


def url_scheme(url: Column | str) -> Column:
    """Lower-case scheme, empty when the text has none."""
    return F.lower(F.regexp_extract(col_of(url), _SCHEME, 1))


def url_authority(url: Column | str) -> Column:
    """The ``//authority`` part (user info, host and port); empty when absent."""
    return F.regexp_extract(_rest_after_scheme(col_of(url)), r"^//([^/?#]*)", 1)


def url_host(url: Column | str) -> Column:
    """Lower-case host name without user info, port or IPv6 brackets; NULL when empty."""
    auth = F.regexp_replace(url_authority(url), r"^.*@", "")
    host = F.when(auth.startswith("["), F.regexp_extract(auth, r"^\[([^\]]*)\]", 1)
                  ).otherwise(F.regexp_replace(auth, r":.*$", ""))
    host = F.lower(host)
    return F.when(host != F.lit(""), host)


def url_path(url: Column | str) -> Column:
    """The path: after the authority, before ``?`` or ``#``."""
    rest = F.regexp_replace(_rest_after_scheme(col_of(url)), r"^//[^/?#]*", "")
    return F.regexp_extract(rest, r"^([^?#]*)", 1)


def url_query(url: Column | str) -> Column:
    """The query text after ``?`` and before ``#``; empty when absent."""
    return F.regexp_extract(col_of(url), r"^[^?#]*\?([^#]*)", 1)


def percent_decode(c: Column | str) -> Column:
    """Percent-escapes decoded; ``+`` is kept (path decoding), bad escapes give NULL."""
    return F.try_url_decode(F.replace(col_of(c), F.lit("+"), F.lit("%2B")))


def query_param(url: Column | str, name: str, case_insensitive: bool = False) -> Column:
    """First non-empty value of query parameter ``name``, percent-decoded (``+`` is a space).

    With ``case_insensitive`` an exact-case match is preferred, then any case.
    """
    pairs = F.split(url_query(url), "&")
    kv = F.transform(pairs, lambda p: F.struct(
        F.try_url_decode(F.substring_index(p, "=", 1)).alias("k"),
        F.when(p.contains("="), F.try_url_decode(
            F.substring(p, F.instr(p, "=") + 1, F.lit(1 << 30)))).alias("v")))
    present = F.filter(kv, lambda x: x["v"].isNotNull() & (x["v"] != F.lit("")))
    exact = F.get(F.filter(present, lambda x: x["k"] == F.lit(name)), 0)["v"]
    if not case_insensitive:
        return exact
    anycase = F.get(F.filter(present, lambda x: F.lower(x["k"]) == F.lit(name.lower())), 0)["v"]
    return F.coalesce(exact, anycase)


def last_segment(url: Column | str) -> Column:
    """Last segment of the URL path."""
    return F.substring_index(url_path(url), "/", -1)


# ------------------------------------------------------------------ download URL policy


def _is_private_ipv4(host: Column) -> Column:
    o1 = F.split(host, r"\.").getItem(0).try_cast("int")
    o2 = F.split(host, r"\.").getItem(1).try_cast("int")
    return host.rlike(_IPV4) & (
        o1.isin(10, 127, 0) | ((o1 == 172) & o2.between(16, 31)) | ((o1 == 192) & (o2 == 168))
        | ((o1 == 169) & (o2 == 254)))


def _is_private_ipv6(host: Column) -> Column:
    h = F.lower(host)
    loopback = h.rlike(r"^(0{0,4}:){1,7}:?0{0,3}1$") | (h == F.lit("::1"))
    link_local = h.rlike(r"^fe[89ab][0-9a-f]:")
    unique_local = h.rlike(r"^f[cd][0-9a-f]{2}:")
    return h.contains(":") & (loopback | link_local | unique_local)


def url_audit_reason(url: Column | str, allowed_hosts=DEFAULT_ALLOWED_HOSTS) -> Column:
    """The first download-policy rule ``url`` fails, NULL when it passes.

    Rules in order: ``empty``, ``no_host``, ``bad_scheme`` (not http/https), ``not_https``,
    ``blocked_host``, ``private_ip`` (private, loopback or link-local IP literal) and
    ``not_allowed`` (host not exactly in ``allowed_hosts``). The URL is trimmed first and
    host names compare without case. No name is resolved. For wide tables prefer
    ``with_url_audit``, which computes the host once.
    """
    u = strip(col_of(url))
    return _audit_reason(u, url_host(u), url_scheme(u), allowed_hosts)


def audit_reason_of(u: Column, host: Column, scheme: Column, allowed_hosts) -> Column:
    """``url_audit_reason`` from a trimmed URL and its already computed host and scheme."""
    return _audit_reason(u, host, scheme, allowed_hosts)


def _audit_reason(u: Column, host: Column, scheme: Column, allowed_hosts) -> Column:
    allowed = [h.lower() for h in allowed_hosts]
    return (F.when(u.isNull() | (u == F.lit("")), F.lit("empty"))
            .when(host.isNull(), F.lit("no_host"))
            .when(~scheme.isin("http", "https"), F.lit("bad_scheme"))
            .when(scheme != F.lit("https"), F.lit("not_https"))
            .when(host.isin(*BLOCKED_HOSTS), F.lit("blocked_host"))
            .when(_is_private_ipv4(host) | _is_private_ipv6(host), F.lit("private_ip"))
            .when(~host.isin(*allowed) if allowed else F.lit(True), F.lit("not_allowed")))


def with_url_audit(df: DataFrame, url_col: str, allowed_hosts=DEFAULT_ALLOWED_HOSTS,
                   reason: str = "url_reason", host: str = "url_host") -> DataFrame:
    """``df`` with the URL's host and its first failed policy rule (see ``url_audit_reason``).

    The trimmed URL and its host are projected first so that each is computed once per row.
    """
    staged = df.withColumn("_u", strip(url_col)).withColumn(host, url_host("_u")).withColumn(
        "_scheme", url_scheme("_u"))
    return staged.withColumn(reason, _audit_reason(F.col("_u"), F.col(host), F.col("_scheme"),
                                                   allowed_hosts)).drop("_u", "_scheme")


# ------------------------------------------------------------------------ file types


def _extension_of(name: Column) -> Column:
    ext = F.lower(F.substring_index(name, ".", -1))
    return F.when(name.contains(".") & (ext != F.lit("")), ext)


def file_extension(url: Column | str) -> Column:
    """Lower-case extension of the path's last segment, else of the ``filename``, ``file`` or
    ``name`` query parameter; NULL when none has one."""
    u = col_of(url)
    return F.coalesce(_extension_of(last_segment(u)),
                      *[_extension_of(query_param(u, p)) for p in ("filename", "file", "name")])


def media_type(content_type: Column | str) -> Column:
    """Content type before any ``;`` parameters, trimmed and lower-cased."""
    return F.lower(strip(F.substring_index(col_of(content_type), ";", 1)))


def _pairing_map() -> Column:
    return F.create_map(*[x for ext, types in EXTENSION_CONTENT_TYPES.items()
                          for x in (F.lit(ext), F.array(*[F.lit(t) for t in types]))])


def file_type_reason(url: Column | str, content_type: Column | str) -> Column:
    """First file-type rule that fails, NULL when the file may be stored.

    ``no_extension``, ``extension_not_allowed``, ``content_type_not_allowed`` (a missing type
    passes) and ``mismatch`` (a known extension/type pairing is violated).
    """
    ext = file_extension(url)
    ct = col_of(content_type)
    mt = media_type(ct)
    has_type = ct.isNotNull() & (ct != F.lit(""))
    expected = F.try_element_at(_pairing_map(), ext)
    return (F.when(ext.isNull(), F.lit("no_extension"))
            .when(~ext.isin(*ALLOWED_EXTENSIONS), F.lit("extension_not_allowed"))
            .when(has_type & ~mt.isin(*ALLOWED_CONTENT_TYPES), F.lit("content_type_not_allowed"))
            .when(has_type & expected.isNotNull() & ~F.array_contains(expected, mt),
                  F.lit("mismatch")))


# ------------------------------------------------------------------ signed-link expiry


# About 3,000 years: longer lifetimes and later signing times are unreadable values.
LONGEST_SECONDS = 100_000_000_000
EXPIRY_COLUMNS = ("kind", "signed_at", "ttl_seconds", "expires_at", "seconds_left", "expired",
                  "parse_error")


def _in_range(value: Column, per_second: int = 1) -> Column:
    """``value`` unless it is further from zero than any time a timestamp can hold."""
    return F.when(F.abs(value) <= LONGEST_SECONDS * per_second, value)


def with_link_expiry(df: DataFrame, url_col: str, as_of) -> DataFrame:
    """``df`` with the expiry facts of the signed link in ``url_col``.

    ``kind`` is ``s3`` when ``X-Amz-Date`` and ``X-Amz-Expires`` are present (names in any
    case), ``service`` when ``systemDate`` and ``expires`` (milliseconds) are, else ``none``.
    Adds kind, signed_at, ttl_seconds, expires_at = signed_at + ttl, seconds_left (whole
    seconds from ``as_of``, negative when past), expired (``as_of >= expires_at``) and
    parse_error. A link whose values cannot be read has NULL times, a parse error and is not
    expired. The query parameters are extracted in a first projection, so each is parsed once.
    """
    now = F.lit(as_of).cast("timestamp")
    params = df.select(
        "*",
        query_param(url_col, "X-Amz-Date", case_insensitive=True).alias("_amz_date"),
        query_param(url_col, "X-Amz-Expires", case_insensitive=True).alias("_amz_exp"),
        query_param(url_col, "systemDate").alias("_sys_date"),
        query_param(url_col, "expires").alias("_exp_ms"))
    kind = (F.when(F.col("_amz_date").isNotNull() & F.col("_amz_exp").isNotNull(), F.lit("s3"))
            .when(F.col("_sys_date").isNotNull() & F.col("_exp_ms").isNotNull(),
                  F.lit("service"))
            .otherwise(F.lit("none")))
    sys_ms = strip("_sys_date").try_cast("bigint")
    parsed = params.select(
        "*", kind.alias("kind"),
        F.try_to_timestamp("_amz_date", F.lit("yyyyMMdd'T'HHmmss'Z'")).alias("_s3_signed"),
        _in_range(strip("_amz_exp").try_cast("bigint")).alias("_s3_ttl"),
        F.timestamp_millis(_in_range(sys_ms, 1000)).alias("_svc_signed"),
        _in_range(F.floor(strip("_exp_ms").try_cast("bigint") / F.lit(1000)).cast("bigint"))
        .alias("_svc_ttl"))
    k = F.col("kind")
    signed = F.when(k == "s3", F.col("_s3_signed")).when(k == "service", F.col("_svc_signed"))
    ttl = F.when(k == "s3", F.col("_s3_ttl")).when(k == "service", F.col("_svc_ttl"))
    error = (F.when((k == "s3") & F.col("_s3_signed").isNull(), F.lit("bad X-Amz-Date"))
             .when((k == "s3") & F.col("_s3_ttl").isNull(), F.lit("bad X-Amz-Expires"))
             .when((k == "service") & F.col("_svc_signed").isNull(), F.lit("bad systemDate"))
             .when((k == "service") & F.col("_svc_ttl").isNull(), F.lit("bad expires")))
    staged = parsed.select("*", F.when(error.isNull(), signed).alias("signed_at"),
                           F.when(error.isNull(), ttl).alias("ttl_seconds"),
                           error.alias("parse_error"))
    expires_at = F.timestamp_add("SECOND", F.col("ttl_seconds"), F.col("signed_at"))
    staged = staged.withColumn("expires_at", expires_at)
    # whole seconds, truncated toward zero
    left = ((F.unix_micros("expires_at") - F.unix_micros(now)) / F.lit(1_000_000)).cast("bigint")
    return (staged.withColumn("seconds_left", left)
            .withColumn("expired", F.coalesce(now >= F.col("expires_at"), F.lit(False)))
            .drop("_amz_date", "_amz_exp", "_sys_date", "_exp_ms", "_s3_signed", "_s3_ttl",
                  "_svc_signed", "_svc_ttl"))


# ---------------------------------------------------------------------------- redaction


def redact_url(url: Column | str) -> Column:
    """Replace the values of sensitive query parameters by ``[REDACTED]``.

    Parameter names, their order and case, other values and the rest of the URL are kept;
    a URL without a query is returned unchanged. Redacting twice equals redacting once.
    """
    u = col_of(url)
    names = "|".join(p.replace("-", r"\-") for p in SENSITIVE_PARAMS)
    head = F.regexp_extract(u, r"^([^?#]*\?)", 1)
    query = url_query(u)
    tail = F.regexp_extract(u, r"^[^#]*(#.*)$", 1)
    masked = F.regexp_replace(query, rf"(?i)(^|&)({names})=[^&]*", "$1$2=[REDACTED]")
    return F.when(u.isNotNull() & (query != F.lit("")), F.concat(head, masked, tail)
                  ).otherwise(u)


def redact_text(text: Column | str, max_length: int = 500) -> Column:
    """Mask secrets in free text, then sensitive parameters of embedded http(s) URLs, then cut
    text longer than ``max_length`` to ``max_length - 3`` characters plus ``...``."""
    t = col_of(text)
    for pattern, replacement in SECRET_FORMS:
        t = F.regexp_replace(t, pattern, replacement)
    urls = F.regexp_extract_all(t, F.lit(r"""(https?://[^\s"'<>]+)"""), 1)
    t = F.aggregate(urls, t, lambda acc, u: F.replace(acc, u, redact_url(u)))
    return F.when(F.length(t) > max_length,
                  F.concat(F.substring(t, 1, max_length - 3), F.lit("..."))).otherwise(t)
