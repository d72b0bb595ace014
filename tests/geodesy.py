"""Reference geodesic calculations for tests, using different algorithms from the library's."""

import numpy as np

A = 6378.137
F = 1 / 298.257223563
E2 = F * (2 - F)


def distance_km(lat1, lon1, lat2, lon2):
    """Compute vectorised distances with Vincenty's formula. Fails for nearly antipodal points."""
    u1, u2 = (np.arctan((1 - F) * np.tan(np.radians(lat))) for lat in (lat1, lat2))
    delta_lon = lam = np.radians(np.subtract(lon2, lon1))
    for _ in range(20):
        north = np.cos(u1) * np.sin(u2) - np.sin(u1) * np.cos(u2) * np.cos(lam)
        sin_sigma = np.hypot(np.cos(u2) * np.sin(lam), north)
        cos_sigma = np.sin(u1) * np.sin(u2) + np.cos(u1) * np.cos(u2) * np.cos(lam)
        sigma = np.arctan2(sin_sigma, cos_sigma)
        sin_alpha = (
            np.cos(u1) * np.cos(u2) * np.sin(lam) / np.maximum(sin_sigma, 1e-300)
        )
        cos_sq_alpha = np.maximum(1 - sin_alpha**2, 1e-30)
        cos_2sm = cos_sigma - 2 * np.sin(u1) * np.sin(u2) / cos_sq_alpha
        c = F / 16 * cos_sq_alpha * (4 + F * (4 - 3 * cos_sq_alpha))
        lam = delta_lon + (1 - c) * F * sin_alpha * (
            sigma + c * sin_sigma * (cos_2sm + c * cos_sigma * (2 * cos_2sm**2 - 1))
        )
    u_sq = cos_sq_alpha * E2 / (1 - E2)
    a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    inner = cos_sigma * (2 * cos_2sm**2 - 1) - b / 6 * cos_2sm * (
        4 * sin_sigma**2 - 3
    ) * (4 * cos_2sm**2 - 3)
    return A * (1 - F) * a * (sigma - b * sin_sigma * (cos_2sm + b / 4 * inner))


def integrate_geodesic(lat, lon, azimuth, length_km, steps: int = 2000):
    """Return geodesic endpoints by integrating the geodesic equation on the ellipsoid with RK4."""
    phi, lam, alpha = np.radians([lat, lon, azimuth])
    up = np.array([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)])
    east = np.array([-np.sin(lam), np.cos(lam), 0 * lam])
    scale = np.array([[1], [1], [1 - E2]])
    position = A / np.sqrt(1 - E2 * np.sin(phi) ** 2) * up * scale
    state = np.array(
        [position, east * np.sin(alpha) + np.cross(up, east, axis=0) * np.cos(alpha)]
    )

    def derivative(state):
        normal, velocity = state[0] / scale, state[1]
        return np.array(
            [velocity, -normal * (velocity**2 / scale).sum(0) / (normal**2).sum(0)]
        )

    step = length_km / steps
    for _ in range(steps):
        k1 = derivative(state)
        k2 = derivative(state + step / 2 * k1)
        k3 = derivative(state + step / 2 * k2)
        state = state + step / 6 * (
            k1 + 2 * k2 + 2 * k3 + derivative(state + step * k3)
        )
    x, y, z = state[0]
    return np.degrees(np.arctan2(z, (1 - E2) * np.hypot(x, y))), np.degrees(
        np.arctan2(y, x)
    )
