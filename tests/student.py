"""Student's t distribution by plain numeric integration, to compare results with."""

import numpy as np


def two_sided_p(t: float, df: float, steps: int = 200_001) -> float:
    """With t = sqrt(df) * tan(angle), the density is proportional to cos(angle) ** (df - 1)."""
    def mass(start: float) -> float:
        angle = np.linspace(start, np.pi / 2, steps)
        density = np.cos(angle).clip(0) ** (df - 1)
        # Simpson's rule
        return float(density[0] + density[-1] + 4 * density[1:-1:2].sum() + 2 * density[2:-1:2].sum()) * (angle[1] - angle[0]) / 3
    return mass(np.arctan(abs(t) / np.sqrt(df))) / mass(0.0)


def quantile_975(df: float) -> float:
    low, high = 0.0, 13.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if two_sided_p(middle, df) > 0.05 else (low, middle)
    return low
