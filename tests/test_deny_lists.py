"""Tests for the proposed deny list's CIDR ranges and backtest."""

import ipaddress
import random

from portcullis.analyses import deny_lists
from portcullis.queries import scrapers
from tests.builders import (
    DAY,
    make_df,
    timestamp_at,
    make_enriched_log,
    make_request,
    make_requests,
    make_user_agent_rotation,
    write_tables,
)


def test_minimal_ranges_cover_blockable_ips_and_exclude_protected_ips(spark):
    rng = random.Random(2)
    offsets = rng.sample(range(3 * 256), 120)
    ips = [ipaddress.ip_address("198.18.0.0") + offset for offset in offsets]
    scraper_ips = ips[:100]
    shopper_ips = ips[95:115]
    allow_listed_ips = ips[115:]
    records = [
        *make_user_agent_rotation("scraper", ip="2001:db8::1"),
        *(make_request(ip=str(ip), session="scraper") for ip in scraper_ips),
        *(make_request(ip=str(ip), session="shopper") for ip in shopper_ips),
    ]
    entries = [
        (n, "allow", str(ip), timestamp_at(0)) for n, ip in enumerate(allow_listed_ips)
    ]
    rows = deny_lists.deny_list_ranges(
        make_enriched_log(spark, records), make_df(spark, "ip_list_entries", entries)
    ).collect()

    protected_ips = {*shopper_ips, *allow_listed_ips}
    blockable_ips = set(scraper_ips) - protected_ips

    def find_widest_blockable_range(ip):
        networks = (
            ipaddress.ip_network((ip, prefix_len), strict=False)
            for prefix_len in range(24, 33)
        )
        return next(
            network for network in networks if protected_ips.isdisjoint(network)
        )

    covered_ips = [ip for row in rows for ip in ipaddress.ip_network(row.cidr)]
    assert blockable_ips <= set(covered_ips) and protected_ips.isdisjoint(covered_ips)
    assert (
        len(rows)
        == len(set(map(find_widest_blockable_range, blockable_ips)))
        < len(blockable_ips)
    )
    assert (
        sum(row.addresses for row in rows)
        == sum(row.num_scraped for row in rows)
        == len(blockable_ips)
    )


def test_ip_is_deny_listed_from_next_day_until_expiry(spark):
    records = [
        *make_user_agent_rotation("first", at=0, ip="proxy"),
        *make_user_agent_rotation("again", at=3 * DAY, ip="proxy"),
        *make_user_agent_rotation("elsewhere", at=3 * DAY, ip="fresh"),
        *make_requests(2, 3 * DAY, ip="proxy", session="shopper"),
    ]
    rows = deny_lists.deny_list_backtest(
        make_enriched_log(spark, records), lifetimes=[2, 3]
    ).collect()
    assert sorted(rows) == [
        ("2024/01/01", 2, 10, 0, 0, 0.0),
        ("2024/01/01", 3, 10, 0, 0, 0.0),
        ("2024/01/04", 2, 20, 0, 0, 0.0),
        ("2024/01/04", 3, 20, 10, 2, 0.5),
    ]


def test_second_site_shoppers_are_excluded_from_ranges_and_counted_in_backtest(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        requests_bc=[
            *make_user_agent_rotation("s", ip="198.18.0.1"),
            make_request(session="s", ip="198.18.0.3"),
        ],
        requests_ecp=[
            make_request(session="s", ip="198.18.0.2"),
            *make_requests(5, DAY, ip="198.18.0.1"),
        ],
    )
    ranges = scrapers.deny_list_ranges(spark, data_dir).collect()
    assert sorted(row.cidr for row in ranges) == ["198.18.0.1/32", "198.18.0.3/32"]
    next_day_rows = (
        scrapers.deny_list_backtest(spark, data_dir)
        .filter("day = '2024/01/02'")
        .collect()
    )
    assert [row.other_stopped for row in next_day_rows] == [5] * 4
