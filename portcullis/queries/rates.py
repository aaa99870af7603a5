"""Jobs that analyse request rates, rate limiting and other firewall rules."""

from pyspark.sql import DataFrame, SparkSession

from portcullis import settings
from portcullis.analyses import limits, probes, rates, rules
from portcullis.functions.conditions import is_endpoint_request, has_session
from portcullis.queries.inputs import all_logs, main_log
from portcullis.sources.logs import read_table


def blocked_by_rule_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the IPs blocked by any rule that was ever configured to block."""
    blocking_rules = rules.blocking_rules(read_table(spark, data_dir, "rule_versions"))
    log = main_log(spark, data_dir)
    return rates.top_blocked_identities(
        log, rates.ADDRESS_IDENTITY, blocking_rules
    ).drop("site")


def fastest_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank five-minute request bursts from sessions on the product page."""
    return rates.top_request_bursts(
        main_log(spark, data_dir),
        identity=["c_session"],
        min_rate=settings.FAST_BOT_RATE,
        where=is_endpoint_request() & has_session(),
    ).drop("site")


def rate_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate rate limits by the traffic each would have flagged."""
    return limits.rate_threshold_sweep(main_log(spark, data_dir))


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles of five-minute request rates per IP."""
    return limits.approx_rate_quantiles(main_log(spark, data_dir))


def sliding_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each IP's peak in a sliding five-minute window, as tumbling windows can split bursts."""
    return limits.sliding_peak_rates(main_log(spark, data_dir))


def rate_limit_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure traffic allowed above the rate limit in effect at the time, and the time to block."""
    rule_versions = read_table(spark, data_dir, "rule_versions")
    return limits.rate_limit_leakage(main_log(spark, data_dir), rule_versions)


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs that are repeatedly blocked by the rate limit."""
    return limits.repeat_offenders(main_log(spark, data_dir))


def subnet_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find request bursts distributed across a subnet."""
    return limits.subnet_bursts(main_log(spark, data_dir))


def login_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs with repeated login attempts and count the attempts the firewall allowed."""
    return limits.login_attacks(all_logs(spark, data_dir))


def rule_version_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by terminating rule version."""
    rule_versions = read_table(spark, data_dir, "rule_versions")
    return rules.rule_version_hits(all_logs(spark, data_dir), rule_versions)


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a terminating rule's traffic in the day before and after each version change."""
    rule_versions = read_table(spark, data_dir, "rule_versions")
    return rules.rule_change_impact(all_logs(spark, data_dir), rule_versions)


def ip_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each allow and deny list entry is used, and whether it is enforced."""
    entries = read_table(spark, data_dir, "ip_list_entries")
    return rules.ip_list_audit(all_logs(spark, data_dir), entries)


def missed_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paths requested mostly by scanners that the firewall still allows."""
    return probes.missed_probes(all_logs(spark, data_dir))
