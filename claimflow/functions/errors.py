"""Failure categories: from an HTTP status, an operating-system error number, or the words used.

A status or error number inside a failure text has a defined meaning, so it decides first. Otherwise
the first cause in ``CAUSES`` whose wording occurs in the error type or text gives kind and category.
"""

from __future__ import annotations

import errno

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimflow.functions.text import col_of

TRANSIENT, AUTH, PERMANENT, UNKNOWN = "transient", "auth", "permanent", "unknown"

# Categories worth another attempt.
RETRYABLE = (TRANSIENT, AUTH, UNKNOWN)

# Causes by their wording, most telling first: kind, pattern (any case), category.
CAUSES = (
    ("expired", r"\bexpired\b", AUTH),
    ("not_signed_in", r"unauth|authenticat|authorizationfailed|credential", AUTH),
    ("timeout", r"time[sd]?[ -]?out|deadline", TRANSIENT),
    ("overload", r"too many|throttl|\bbusy\b|quota|slow down", TRANSIENT),
    ("refused", r"forbidden|denied|not (allowed|permitted|in allowlist)", PERMANENT),
    ("missing", r"not found|no such|does(n't| not) exist", PERMANENT),
    ("unusable", r"mismatch|malformed|unsupported|too large|decodeerror|invalid", PERMANENT),
    ("connection", r"connect|network|socket|unreachable|unavailable|went away|\breset\b", TRANSIENT),
    ("conflict", r"conflict|concurrent|deadlock", TRANSIENT),
)

# Operating-system errors that stay until someone steps in, such as a full disk; others, such as a
# reset connection, can pass.
LASTING_ERRNOS = (errno.EPERM, errno.ENOENT, errno.EACCES, errno.ENOTDIR, errno.EISDIR,
                  errno.EINVAL, errno.ENOSPC, errno.EROFS, errno.ENAMETOOLONG)


def http_general_category(status: Column | str) -> Column:
    """General profile: 302 and 401 auth; 429 transient; other 4xx permanent; 5xx and above
    transient; 2xx and anything else unknown. NULL stays NULL."""
    s = col_of(status)
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s.between(200, 299), F.lit(UNKNOWN))
            .when(s.isin(302, 401), F.lit(AUTH))
            .when(s == 429, F.lit(TRANSIENT))
            .when(s.between(400, 499), F.lit(PERMANENT))
            .when(s >= 500, F.lit(TRANSIENT))
            .otherwise(F.lit(UNKNOWN)))


def http_lookup_category(status: Column | str) -> Column:
    """Lookup-service profile: 401 auth; other 4xx except 429 permanent; anything else
    (429, 5xx, other codes) transient."""
    s = col_of(status)
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s == 401, F.lit(AUTH))
            .when(s.between(400, 499) & (s != 429), F.lit(PERMANENT))
            .otherwise(F.lit(TRANSIENT)))


def http_lookup_retryable(status: Column | str) -> Column:
    """Only transient lookup failures are retried; auth and permanent ones are not."""
    return http_lookup_category(status) == F.lit(TRANSIENT)


def _number(text: Column, pattern: str) -> Column:
    return F.regexp_extract(text, pattern, 1).try_cast("int")


def _first_cause(words: Column, part: int) -> Column:
    """Kind (0) or category (2) of the first cause found in ``words``, else NULL."""
    return F.coalesce(*[F.when(words.rlike(f"(?i){cause[1]}"), F.lit(cause[part])) for cause in CAUSES])


def classify_error(error_type: Column | str, error_text: Column | str) -> Column:
    """Category of a failure known by its type name and text; ``unknown`` when neither tells."""
    text = F.coalesce(col_of(error_text), F.lit(""))
    status = _number(text, r"(?i)(?:^|\b(?:http|status)\D{0,10})([1-5]\d\d)\b")
    number = _number(text, r"(?i)\berrno (\d+)")
    by_status = http_general_category(status)
    return (F.when(by_status != UNKNOWN, by_status)
            .when(number.isin(*LASTING_ERRNOS), F.lit(PERMANENT))
            .when(number.isNotNull(), F.lit(TRANSIENT))
            .otherwise(F.coalesce(_first_cause(F.concat_ws(" ", col_of(error_type), text), 2), F.lit(UNKNOWN))))


def error_kind(error_text: Column | str) -> Column:
    """The cause that a failure text names (``timeout``, ``missing``, ...), NULL when none."""
    return _first_cause(col_of(error_text), 0)


def is_retryable(category: Column | str) -> Column:
    return col_of(category).isin(*RETRYABLE)
