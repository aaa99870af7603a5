"""IPv4 column expressions. Logged addresses may be IPv6 or malformed; these parse to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    format_string,
    lit,
    ltrim,
    shiftright,
    split,
    substring_index,
    when,
)

ADDRESS_BITS = 32

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_ADDRESS = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_PREFIX_LENGTH = "0*(?:3[0-2]|[12]?[0-9])"


def is_ipv4(address: Column) -> Column:
    """Check for a dotted-decimal IPv4 address with no leading zeros or whitespace."""
    return address.rlike(rf"\A{_ADDRESS}\z")


def is_ipv4_range(cidr: Column) -> Column:
    """Check for IPv4 CIDR notation with a prefix length from 0 to 32."""
    return cidr.rlike(rf"\A{_ADDRESS}/{_PREFIX_LENGTH}\z")


def ipv4_number(address: Column) -> Column:
    """Convert an IPv4 address to its unsigned 32-bit integer value."""
    octets = split(address, r"\.")
    ip_int = sum(octets[index].cast("long") * 256 ** (3 - index) for index in range(4))
    return when(is_ipv4(address), ip_int)


def network_prefix(ip_int: Column, length: Column) -> Column:
    """Return the leading ``length`` bits of an integer address."""
    return call_function("shiftright", ip_int, ADDRESS_BITS - length)


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length in bits of the longest common prefix of two integer addresses."""
    xor_bits = ltrim(F.bin(left.bitwiseXOR(right)), lit("0"))
    return ADDRESS_BITS - F.length(xor_bits)


def covering_cidr(first_ip: Column, last_ip: Column) -> Column:
    """The narrowest range that holds two address numbers, such as ``10.1.2.64/26``."""
    length = common_prefix_length(first_ip, last_ip)
    network = call_function(
        "shiftleft", network_prefix(first_ip, length), ADDRESS_BITS - length
    )
    octets = (shiftright(network, bits).bitwiseAND(255) for bits in (24, 16, 8, 0))
    return format_string("%s.%s.%s.%s/%s", *octets, length)


def subnet(address: Column) -> Column:
    """Return the /24 subnet containing the address, e.g. ``10.1.2.0/24``."""
    return when(
        is_ipv4(address), concat(substring_index(address, ".", 3), lit(".0/24"))
    )
