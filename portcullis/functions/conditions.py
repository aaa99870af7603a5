"""Filter predicates for the enriched log.

They follow SQL three-valued logic: a request is filtered out if the predicate evaluates to null.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col

from portcullis import settings


def all_not_null(*columns: str) -> Column:
    """Match rows where all the given columns are non-null."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))


def is_allowed() -> Column:
    """Match requests allowed by the firewall."""
    return col("action") == "ALLOW"


def is_blocked() -> Column:
    """Match requests blocked by the firewall."""
    return col("action") == "BLOCK"


def is_challenged() -> Column:
    """Match requests that received a CAPTCHA challenge."""
    return col("action") == "CAPTCHA"


def has_session() -> Column:
    """Match requests with a non-empty session cookie."""
    return col("c_session") != ""


def is_blocked_by(rules: Sequence[str] = (settings.RATE_LIMIT_RULE,)) -> Column:
    """Match requests blocked by any of the given rules."""
    return is_blocked() & col("terminating_rule").isin(*rules)


def is_unlisted_traffic(rules: Sequence[str] = settings.UNLISTED_RULES) -> Column:
    """Match requests that hit no allowlist or denylist and were subject to rate limiting."""
    return col("terminating_rule").isin(*rules)


def is_declared_bot(ignored_agents: Sequence[str] = settings.IGNORED_AGENTS) -> Column:
    """Match self-identified non-browser user agents, excluding the shop's own by default."""
    return col("signal_nobrowser") & ~col("user_agent").isin(*ignored_agents)


def is_browser_like(
    known_bot_rules: Sequence[str] = settings.KNOWN_BOT_RULES,
) -> Column:
    """Match requests that neither the user agent nor an allow rule identifies as bot traffic."""
    return ~col("terminating_rule").isin(*known_bot_rules) & ~col("signal_nobrowser")


def is_endpoint_request(path: str = settings.PRODUCT_PAGE) -> Column:
    """Match requests whose URI equals ``path``, which defaults to the product page."""
    return col("uri") == path
