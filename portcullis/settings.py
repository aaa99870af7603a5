"""Configuration constants for the shop and its firewall.

Jobs use these values as parameter defaults.
"""

# Protected sites and their raw log tables.
SITE_TABLES = {"BC": "requests_bc", "ECP": "requests_ecp"}
SITES = tuple(SITE_TABLES)
DEFAULT_SITE = "BC"

# Rule IDs. A request terminates at an unlisted rule when no allowlist or denylist matched it,
# and at a known-bot rule when the shop explicitly allows that bot.
RATE_LIMIT_RULE = "rate-limit"
ATTACK_RULE = "attack-signatures"
UNLISTED_RULES = ("Default_Action", RATE_LIMIT_RULE)
KNOWN_BOT_RULES = (
    "waf-whitelist",
    "bot-label-whitelist",
    "seo-crawler",
    "seo-crawler-vpn",
    "allow-newrelic-header-check",
)

# Request labels added by AWS WAF Bot Control.
LABEL_PREFIX = "awswaf:managed:aws:bot-control:"
VERIFIED_LABEL = "bot:verified"
CATEGORY_LABEL = "bot:category:"
NAME_LABEL = "bot:name:"
AUTOMATED_BROWSER_LABEL = "signal:automated_browser"
NON_BROWSER_LABEL = "signal:non_browser_user_agent"
BOT_DATA_CENTER_LABEL = "signal:known_bot_data_center"

# The shop's pages, query parameters and session cookie, and the user agent of its own app.
SHOP_ORIGIN = "https://shop.example"
PRODUCT_PAGE = "/artikeldetails"
PRODUCT_PARAMETER = "search"
BASKET_ADDITION = "/basket&rm=add"
CHECKOUT_PAGE = "/checkout"
LOGIN_PAGE = "/account/login"
CATALOG_PREFIXES = ("/ersatzteile-verschleissteile/",)
PAGE_MODE_PATTERN = "^rm=[a-zA-Z0-9]+"
SESSION_COOKIE_PREFIX = "session"
IGNORED_AGENTS = ("ios-de-1.0.0",)

# Thresholds are exclusive: a value must be strictly greater to qualify.
RATE_WINDOW_MS = 300_000
FAST_ADDRESS_RATE = 400
FAST_BOT_RATE = 50
SCRAPER_SESSION_AGENTS = 9
HEAVY_AGENT_REQUESTS = 5_000

# Row limits for the daily results, and the height to which the trend is scaled.
RANKING_LIMIT = 1_000
SCRAPED_URL_LIMIT = 100
SCRAPED_PRODUCT_LIMIT = 200_000
TREND_HEIGHT = 20
