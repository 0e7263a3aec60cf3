"""IPv4 address helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"([01]?\d{1,2}|2[0-4]\d|25[0-5])"
_DOTTED_QUAD = rf"^{_OCTET}(\.{_OCTET}){{3}}\z"


def ipv4_to_long(text) -> Column:
    """Dotted IPv4 text to its numeric value; null unless it is a valid address.

    White space around the address is ignored. Each of the four parts must be
    a decimal number from 0 to 255; IPv6, lists and junk give null.
    """
    t = F.btrim(F.col(text) if isinstance(text, str) else text, F.lit(" \t\n\x0b\f\r"))
    value = F.aggregate(F.split(t, r"\."), F.lit(0).cast("long"), lambda total, part: total * 256 + part.try_cast("long"))
    return F.when(t.rlike(_DOTTED_QUAD), value)
