"""Positions and geodesic distances on the WGS-84 ellipsoid, in kilometres.

Distances are computed between *positions*: Earth-centred, Earth-fixed (ECEF) ``(x, y, z)`` structs.
Convert each row once with ``to_ecef``; distances between nearby rows then need only arithmetic.
"""

import math

from blotter.functions.sql import bind, double

# The WGS-84 ellipsoid.
EQUATOR_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563
POLAR_RADIUS_KM = EQUATOR_RADIUS_KM * (1 - FLATTENING)

# Upper bound on the geodesic distance between any two points.
MAX_GEODESIC_KM = 20_004.0

# Up to this distance, chord length alone gives the geodesic distance to within 0.05 mm.
MAX_LOCAL_KM = 15.0

# Map grid resolution, in cells (or nodes) per degree.
CELLS_PER_DEGREE = 200

_A = double(EQUATOR_RADIUS_KM)
_B = double(POLAR_RADIUS_KM)
_F = double(FLATTENING)
_E2 = double(1 - (POLAR_RADIUS_KM / EQUATOR_RADIUS_KM) ** 2)
_SECOND_E2 = double((EQUATOR_RADIUS_KM / POLAR_RADIUS_KM) ** 2 - 1)
_NAN = "double('NaN')"
_ARC_CORRECTION = 1 / (24 * EQUATOR_RADIUS_KM * POLAR_RADIUS_KM)
_REGIONAL_SQUARED_KM = double(200**2)
_BISECTION_STEPS = 22
_PROBE_KM = double(0.01)


def is_valid_coordinate(lat: str = "lat", lon: str = "lon") -> str:
    """Check whether latitude and longitude are in range; false for NaN, null for null."""
    return f"({lat} >= -90 AND {lat} <= 90 AND {lon} >= -180 AND {lon} <= 180)"


def is_not_null_island(lat: str = "lat", lon: str = "lon") -> str:
    """Check whether the coordinates differ from (0, 0), the sentinel for an unknown location."""
    return f"({lat} != 0 OR {lon} != 0)"


def is_known_location(lat: str = "lat", lon: str = "lon") -> str:
    """Check whether the coordinates are in range and not (0, 0)."""
    return f"({is_valid_coordinate(lat, lon)} AND {is_not_null_island(lat, lon)})"


def grid_index(degrees: str) -> str:
    """Return the grid row or column index for a latitude or longitude."""
    return f"CAST(floor({degrees} * {CELLS_PER_DEGREE}) AS int)"


def to_ecef(lat: str = "lat", lon: str = "lon") -> str:
    """Convert coordinates to an ECEF position, with NaN fields if either is null or out of range.

    The fields are never null; otherwise Spark would recompute them to filter nulls before a join.
    """
    phi = f"radians(IF({is_valid_coordinate(lat, lon)}, {lat}, NULL))"
    normal_radius = f"{_A} / sqrt(1 - {_E2} * pow(sin({phi}), 2))"
    return f"""struct(
        coalesce({normal_radius} * cos({phi}) * cos(radians({lon})), {_NAN}) AS x,
        coalesce({normal_radius} * cos({phi}) * sin(radians({lon})), {_NAN}) AS y,
        coalesce({normal_radius} * (1 - {_E2}) * sin({phi}), {_NAN}) AS z)"""


def ecef_latitude(p: str) -> str:
    """Return the latitude where the ray from the Earth's centre through ``p`` meets the surface."""
    return f"degrees(atan2({p}.z, (1 - {_E2}) * hypot({p}.x, {p}.y)))"


def ecef_longitude(p: str) -> str:
    """Return the longitude of an ECEF position."""
    return f"degrees(atan2({p}.y, {p}.x))"


def squared_chord(p: str, q: str) -> str:
    """Return the squared chord length (Euclidean distance) between two positions."""
    return f"(pow({p}.x - {q}.x, 2) + pow({p}.y - {q}.y, 2) + pow({p}.z - {q}.z, 2))"


def geodesic_upper_bound_km(chord: str) -> str:
    """Return an upper bound on the geodesic distance for a chord length; tight for short chords."""
    return f"({chord} + pow({chord}, 3) * {double(4 * _ARC_CORRECTION)} + 1e-9D)"


def local_geodesic_km(p: str, q: str) -> str:
    """Return the geodesic distance between positions at most ``MAX_LOCAL_KM`` apart.

    For positions farther apart, the result is only guaranteed to exceed ``MAX_LOCAL_KM``.
    """
    chord_sq = squared_chord(p, q)
    return f"(sqrt({chord_sq}) * (1 + {chord_sq} * {double(_ARC_CORRECTION)}))"


def is_within_km(p: str, q: str, km: float) -> str:
    """Check whether the geodesic distance between two positions is at most ``km``."""
    if km > MAX_LOCAL_KM:
        return f"({squared_chord(p, q)} <= {double(km**2)} AND {geodesic_km(p, q)} <= {double(km)})"
    return f"({squared_chord(p, q)} <= {double((km - km**3 * _ARC_CORRECTION) ** 2)})"


def geodesic_km(p: str, q: str) -> str:
    """Return the geodesic distance between any two positions, accurate to about 0.1 mm.

    The result is null if either position is invalid (NaN).
    """
    return f"""
        CASE WHEN {squared_chord(p, q)} <= {_REGIONAL_SQUARED_KM} THEN {_regional_geodesic_km(p, q)}
             WHEN NOT isnan({p}.z + {q}.z) THEN {_global_geodesic_km(p, q)} END"""


def local_frame(lat: str, lon: str) -> str:
    """Build a local tangent frame with origin ``at`` and unit vectors ``east`` and ``north``."""
    phi, lam = f"radians({lat})", f"radians({lon})"
    return f"""struct(
        {to_ecef(lat, lon)} AS at,
        struct(-sin({lam}) AS x, cos({lam}) AS y, 0D AS z) AS east,
        struct(-sin({phi}) * cos({lam}) AS x, -sin({phi}) * sin({lam}) AS y, cos({phi}) AS z)
            AS north)"""


def offset_position(frame: str, east_km: str, north_km: str) -> str:
    """Return the position at an offset from a ``local_frame`` origin, in its tangent plane."""
    components = [
        f"{frame}.at.{axis} + {frame}.east.{axis} * ({east_km})"
        f" + {frame}.north.{axis} * ({north_km}) AS {axis}"
        for axis in "xyz"
    ]
    return f"struct({', '.join(components)})"


def distance_and_direction(frame: str, q: str) -> str:
    """Return the geodesic distance ``km`` and initial direction from a ``local_frame`` to ``q``.

    The direction is a unit vector (``east``, ``north``), or zero for coincident points. A long
    geodesic leaves its chord's plane, so its direction uses finite differences of the distance.
    """

    def project_onto(axis: str) -> str:
        dot_product = " + ".join(
            f"({q}.{c} - {frame}.at.{c}) * {frame}.{axis}.{c}" for c in "xyz"
        )
        return f"({dot_product}) / sqrt(greatest({squared_chord(f'{frame}.at', q)}, 1e-30D)) AS {axis}"

    regional_result = f"struct({_regional_geodesic_km(f'{frame}.at', q)} AS km, {project_onto('east')}, {project_onto('north')})"
    probes = f"array({frame}.at, {offset_position(frame, _PROBE_KM, '0')}, {offset_position(frame, '0', _PROBE_KM)})"
    global_result = bind(
        "kms",
        f"transform({probes}, probe -> {_global_geodesic_km('probe', q)})",
        f"""struct(kms[0] AS km, (kms[0] - kms[1]) / {_PROBE_KM} AS east,
                   (kms[0] - kms[2]) / {_PROBE_KM} AS north)""",
    )
    return f"IF({squared_chord(f'{frame}.at', q)} > {_REGIONAL_SQUARED_KM}, {global_result}, {regional_result})"


def _regional_geodesic_km(p: str, q: str) -> str:
    """Compute a geodesic distance of up to 200 km in closed form.

    Converts chord length to arc length using the ellipsoid's curvature at the chord's midpoint,
    along its direction. The formula needs no special case at the poles or the antimeridian.
    """
    chord_sq = squared_chord(p, q)
    curvature_term = f"""
        pow({chord_sq} + {_SECOND_E2} * pow({p}.z - {q}.z, 2), 2) / greatest({chord_sq}, 1e-30D)
        / ({_A} * {_A} * (1 + {_SECOND_E2} * pow(({p}.z + {q}.z) / (2 * {_B}), 2)))"""
    return f"(sqrt({chord_sq}) * (1 + {curvature_term} / 24 + 3 * pow({chord_sq} / ({_A} * {_A}), 2) / 640))"


def _global_geodesic_km(p: str, q: str) -> str:
    """Compute a geodesic distance of any length by bisection on the initial azimuth.

    The endpoints are reflected so that the path starts at the one nearer a pole, in the southern
    hemisphere. The longitude at which it reaches the other endpoint's latitude then increases
    monotonically with the azimuth (Karney, "Algorithms for geodesics", 2013), so bisection also
    converges for antipodal points. The residual after the last step gets a first-order correction.
    The series for longitude and length are from Vincenty, "Direct and inverse solutions of
    geodesics on the ellipsoid", 1975.
    """
    endpoints = f"""struct(
        greatest(abs({p}.z), abs({q}.z)) / {_B} AS start_depth,
        least(hypot({p}.x, {p}.y), hypot({q}.x, {q}.y)) / {_A} AS start_radius,
        -sign({p}.z * {q}.z) * least(abs({p}.z), abs({q}.z)) / {_B} AS end_height,
        atan2(abs({p}.x * {q}.y - {p}.y * {q}.x), {p}.x * {q}.x + {p}.y * {q}.y) AS longitude)"""
    heading = """struct(
        sin(azimuth) * ends.start_radius AS east,
        cos(azimuth) * ends.start_radius AS start_north,
        sqrt(pow(cos(azimuth) * ends.start_radius, 2)
             + (pow(ends.start_depth, 2) - pow(ends.end_height, 2))) AS end_north,
        1 - pow(sin(azimuth) * ends.start_radius, 2) AS tilt)"""
    arc_to_equator = "atan2(ends.start_depth, heading.start_north)"
    arc_from_equator = "atan2(ends.end_height, heading.end_north)"
    aux_sphere = f"""struct(
        {arc_from_equator} + {arc_to_equator} AS arc,
        cos({arc_from_equator} - {arc_to_equator}) AS middle,
        atan2(heading.east * ends.end_height, heading.end_north)
            + atan2(heading.east * ends.start_depth, heading.start_north) AS longitude,
        {_F} / 16 * heading.tilt * (4 + {_F} * (4 - 3 * heading.tilt)) AS c)"""
    state = f"""struct(
        azimuth AS azimuth, heading.east AS east, sphere.arc AS arc, sphere.middle AS middle,
        ends.longitude - sphere.longitude + (1 - sphere.c) * {_F} * heading.east * (
            sphere.arc + sphere.c * sin(sphere.arc) * (
                sphere.middle + sphere.c * cos(sphere.arc) * (2 * pow(sphere.middle, 2) - 1))
        ) AS missed)"""
    next_state = bind(
        "azimuth",
        "trial.azimuth + IF(trial.missed > 0, turn, -turn)",
        bind("heading", heading, bind("sphere", aux_sphere, state)),
    )
    coefficients = """struct(
        1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2))) AS a,
        u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2))) AS b)"""
    distance = f"""
        {_B} * series.a * (trial.arc - series.b * sin(trial.arc) * (
            trial.middle + series.b / 4 * (
                cos(trial.arc) * (2 * pow(trial.middle, 2) - 1)
                - series.b / 6 * trial.middle
                    * (4 * pow(sin(trial.arc), 2) - 3) * (4 * pow(trial.middle, 2) - 3))))
        + {_A} * trial.east * trial.missed"""
    finish = bind(
        "u2",
        f"{_SECOND_E2} * (1 - pow(trial.east, 2))",
        bind("series", coefficients, distance),
    )
    step_sizes = ", ".join(
        double(math.pi / 2**step) for step in range(1, _BISECTION_STEPS + 1)
    )
    initial_state = (
        "struct(0D AS azimuth, 0D AS east, 0D AS arc, 0D AS middle, 1D AS missed)"
    )
    bisection = f"""
        aggregate(array({step_sizes}), {initial_state}, (trial, turn) -> {next_state},
                  trial -> {finish})"""
    return bind("ends", endpoints, bisection)
