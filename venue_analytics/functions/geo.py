"""Geographic column expressions: geohash cells and great-circle distance.

Everything here is a native Spark expression, so it runs inside whole-stage
codegen instead of a per-row Python call.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The geohash base-32 alphabet, in digit order (value 0 to 31).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

EARTH_RADIUS_KM = 6371.0


def valid_point(lat: Column, lon: Column) -> Column:
    """True when both coordinates are present and within their ranges."""
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
    )


def _quotient(value: Column, low: float, high: float, bits: int) -> Column:
    """Floating-point estimate of the interval index, clamped to the valid range."""
    n = 1 << bits
    width = (high - low) / n
    return F.least(
        F.greatest(F.floor((value - F.lit(low)) / F.lit(width)).cast("long"), F.lit(0).cast("long")),
        F.lit(n - 1).cast("long"),
    )


def _corrected(value: Column, q: Column, low: float, high: float, bits: int) -> Column:
    """Nudge the estimate by one against the exact interval edges.

    Bisection puts a value on a midpoint into the upper half, which is the
    same as ``floor((value - low) / width)``.  The edges are dyadic
    fractions of the range, exact in a double, so comparing against them
    gives true bisection even next to an edge.  The top of the range falls
    in the last interval.
    """
    n = 1 << bits
    width = (high - low) / n
    edge = q.cast("double") * F.lit(width) + F.lit(low)
    next_edge = (q + 1).cast("double") * F.lit(width) + F.lit(low)
    return (
        F.when(value < edge, q - 1)
        .when((q < F.lit(n - 1)) & (value >= next_edge), q + 1)
        .otherwise(q)
    )


def _cell_index(value: Column, low: float, high: float, bits: int) -> Column:
    """Index of the bisection interval holding ``value`` after ``bits`` halvings."""
    return _corrected(value, _quotient(value, low, high, bits), low, high, bits)


def _char_table(first_axis_bits: int) -> str:
    """Alphabet re-ordered for one geohash character.

    A character holds five interleaved bits.  When it starts on a longitude
    bit it holds three longitude bits (a) and two latitude bits (b) in the
    order a b a b a; otherwise three latitude and two longitude bits.  The
    returned string maps ``a_bits * 2**(5 - first_axis_bits) + b_bits`` to
    the character, so each character is one substring lookup.
    """
    other = 5 - first_axis_bits
    out = []
    for a in range(1 << first_axis_bits):
        for b in range(1 << other):
            value = 0
            for pos in range(5):
                if pos % 2 == 0:
                    bit = (a >> (first_axis_bits - 1 - pos // 2)) & 1
                else:
                    bit = (b >> (other - 1 - pos // 2)) & 1
                value = (value << 1) | bit
            out.append(GEOHASH_ALPHABET[value])
    return "".join(out)


def geohash(lat: Column, lon: Column, precision: int) -> Column:
    """Standard geohash of a point as a string of ``precision`` characters.

    Bits alternate starting with longitude; each bit halves the current range
    and is 1 when the value is at or above the midpoint.  Null when a
    coordinate is null or out of range.  Prefer :func:`with_geohash` inside
    DataFrame pipelines: it yields the same value with smaller generated code.
    """
    if not 1 <= precision <= 12:
        raise ValueError("geohash precision must be between 1 and 12")
    total = 5 * precision
    nlon, nlat = (total + 1) // 2, total // 2
    ilon = _cell_index(lon, -180.0, 180.0, nlon)
    ilat = _cell_index(lat, -90.0, 90.0, nlat)
    return F.when(valid_point(lat, lon), _chars(ilon, ilat, precision))


def _chars(ilon: Column, ilat: Column, precision: int) -> Column:
    total = 5 * precision
    nlon, nlat = (total + 1) // 2, total // 2
    table = F.lit(_char_table(3))
    chars = []
    for k in range(precision):
        if k % 2 == 0:
            top = 5 * k // 2
            a = F.shiftright(ilon, nlon - 3 - top).bitwiseAND(F.lit(7))
            b = F.shiftright(ilat, nlat - 2 - top).bitwiseAND(F.lit(3))
        else:
            top = (5 * k - 1) // 2
            a = F.shiftright(ilat, nlat - 3 - top).bitwiseAND(F.lit(7))
            b = F.shiftright(ilon, nlon - 2 - (top + 1)).bitwiseAND(F.lit(3))
        chars.append(F.substr(table, a * 4 + b + 1, F.lit(1)))
    return F.concat(*chars)


def with_geohash(df: DataFrame, lat: str, lon: str, precision: int, out: str) -> DataFrame:
    """Add the geohash of (lat, lon) as column ``out``, computed in stages.

    Same result as :func:`geohash`, but each axis index is its own column,
    so the generated code evaluates it once instead of once per character
    (smaller code, much faster to compile).
    """
    if not 1 <= precision <= 12:
        raise ValueError("geohash precision must be between 1 and 12")
    total = 5 * precision
    nlon, nlat = (total + 1) // 2, total // 2
    tmp = [f"_{out}_q_lon", f"_{out}_q_lat", f"_{out}_lon", f"_{out}_lat"]
    df = df.withColumns({
        tmp[0]: _quotient(F.col(lon), -180.0, 180.0, nlon),
        tmp[1]: _quotient(F.col(lat), -90.0, 90.0, nlat),
    })
    df = df.withColumns({
        tmp[2]: _corrected(F.col(lon), F.col(tmp[0]), -180.0, 180.0, nlon),
        tmp[3]: _corrected(F.col(lat), F.col(tmp[1]), -90.0, 90.0, nlat),
    })
    df = df.withColumn(out, F.when(valid_point(F.col(lat), F.col(lon)), _chars(F.col(tmp[2]), F.col(tmp[3]), precision)))
    return df.drop(*tmp)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in kilometres on a sphere (haversine formula)."""
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.least(F.sqrt(a), F.lit(1.0)))


def radius_band_height_deg(radius_km: float, earth_radius_km: float = EARTH_RADIUS_KM) -> float:
    """Latitude band height (degrees) used to block a radius search.

    Two points within ``radius_km`` differ in latitude by at most that angle;
    a small margin keeps floor() rounding from skipping a band.
    """
    return math.degrees(radius_km / earth_radius_km) * (1 + 1e-9)


def _band_cells(band: Column, band_deg: float, radius_km: float,
                earth_radius_km: float) -> Column:
    """Number of longitude cells in a latitude band for a radius search.

    The cell width must cover the widest longitude gap between two points
    within the radius anywhere in the band or its two neighbours, which is
    ``asin(sin(r / R) / cos(lat))`` at the most poleward latitude reached.
    Near the poles the whole band is one cell.
    """
    lower = F.abs((band - 1).cast("double") * F.lit(band_deg) - F.lit(90.0))
    upper = F.abs((band + 2).cast("double") * F.lit(band_deg) - F.lit(90.0))
    poleward = F.least(F.greatest(lower, upper), F.lit(90.0))
    s = math.sin(radius_km / earth_radius_km)
    cos_lat = F.cos(F.radians(poleward))
    span_deg = F.degrees(F.asin(F.lit(s) / cos_lat)) * F.lit(1 + 1e-9)
    return F.when(cos_lat <= F.lit(s), F.lit(1).cast("long")).otherwise(
        F.greatest(F.floor(F.lit(360.0) / span_deg).cast("long"), F.lit(1).cast("long"))
    )


def radius_band(lat: Column, radius_km: float, earth_radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Latitude band index of a point for a radius search."""
    h = radius_band_height_deg(radius_km, earth_radius_km)
    return F.floor((lat + F.lit(90.0)) / F.lit(h)).cast("long")


def radius_cell(band: Column, lon: Column, radius_km: float, earth_radius_km: float = EARTH_RADIUS_KM,
                offset: int = 0) -> Column:
    """Longitude cell of ``lon`` in ``band``, shifted by ``offset`` cells with wrap-around."""
    h = radius_band_height_deg(radius_km, earth_radius_km)
    n = _band_cells(band, h, radius_km, earth_radius_km)
    return F.pmod(F.floor((lon + F.lit(180.0)) / F.lit(360.0) * n).cast("long") + F.lit(offset), n)


def with_radius_block(df: DataFrame, lat: str, lon: str, radius_km: float, out: str = "block",
                      earth_radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Add the block key (band, cell) of each point; null for an invalid point.

    Blocks are about ``radius_km`` on a side, so every point within the
    radius of another lies in that point's block or in one of the blocks
    listed by :func:`with_neighbour_blocks`.
    """
    band = f"_{out}_band"
    df = df.withColumn(band, radius_band(F.col(lat), radius_km, earth_radius_km))
    key = F.struct(F.col(band).alias("band"), radius_cell(F.col(band), F.col(lon), radius_km, earth_radius_km).alias("cell"))
    return df.withColumn(out, F.when(valid_point(F.col(lat), F.col(lon)), key)).drop(band)


def explode_neighbour_blocks(df: DataFrame, lat: str, lon: str, radius_km: float, out: str = "block",
                             earth_radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """One row per input row and distinct block that can hold a point within ``radius_km``.

    Up to nine blocks: the bands above, at and below the point, and in each
    band the cell under the point's longitude and its two neighbours,
    wrapping across the antimeridian.  Rows with an invalid point are
    dropped.  The nine (band, cell) offsets are a constant array exploded
    first, so each block key is one small expression per output row.
    """
    h = radius_band_height_deg(radius_km, earth_radius_km)
    offsets = F.array(*[F.struct(F.lit(db).alias("db"), F.lit(dc).alias("dc"))
                        for db in (-1, 0, 1) for dc in (-1, 0, 1)])
    o, band, n = f"_{out}_o", f"_{out}_band", f"_{out}_n"
    df = df.where(valid_point(F.col(lat), F.col(lon)))
    df = df.withColumn(o, F.explode(offsets))
    df = df.withColumn(band, radius_band(F.col(lat), radius_km, earth_radius_km) + F.col(f"{o}.db"))
    df = df.withColumn(n, _band_cells(F.col(band), h, radius_km, earth_radius_km))
    dc = F.col(f"{o}.dc")
    # In bands of one or two cells the three offsets name the same cell twice.
    keep = (F.col(n) >= 3) | (dc == 0) | ((F.col(n) == 2) & (dc == 1))
    cell = F.pmod(F.floor((F.col(lon) + F.lit(180.0)) / F.lit(360.0) * F.col(n)).cast("long") + dc, F.col(n))
    return (
        df.where(keep)
        .withColumn(out, F.struct(F.col(band).alias("band"), cell.alias("cell")))
        .drop(o, band, n)
    )


def geohash_sql(lat: str, lon: str, precision: int) -> str:
    """The same geohash as a DuckDB SQL expression, for statements checking results.

    Quantizes each axis to its bisection interval index, then reads the
    interleaved bits five at a time.
    """
    total = 5 * precision
    nlon, nlat = (total + 1) // 2, total // 2
    ilon = f"least(floor(({lon} + 180) / 360 * {1 << nlon})::BIGINT, {(1 << nlon) - 1})"
    ilat = f"least(floor(({lat} + 90) / 180 * {1 << nlat})::BIGINT, {(1 << nlat) - 1})"

    def bit(j: int) -> str:
        if j % 2 == 0:
            return f"(({ilon} >> {nlon - 1 - j // 2}) & 1)"
        return f"(({ilat} >> {nlat - 1 - (j - 1) // 2}) & 1)"

    chars = []
    for k in range(precision):
        value = " + ".join(f"({bit(5 * k + b)} << {4 - b})" for b in range(5))
        chars.append(f"substr('{GEOHASH_ALPHABET}', ({value})::INTEGER + 1, 1)")
    valid = (f"{lat} IS NOT NULL AND {lon} IS NOT NULL AND {lat} BETWEEN -90 AND 90 "
             f"AND {lon} BETWEEN -180 AND 180")
    return f"CASE WHEN {valid} THEN {' || '.join(chars)} END"
