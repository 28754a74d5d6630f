"""Production line constants, used as default parameter values by the operators."""

from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal


@dataclass(frozen=True)
class TwinScales:
    """Two scales that weigh each item seconds apart, and the tolerance between their readings."""

    first: int
    second: int
    tolerance: Decimal


TWIN_SCALES = TwinScales(first=48, second=49, tolerance=Decimal(5))

# The scales that the dashboards report on, in line order.
REPORTED_SCALES = (22, 26, 27, 48, 49)

# The scale at the start of the line, and the one on the detour that only some items take.
INTAKE_SCALE = 11
DETOUR_SCALE = 30

# The mode code of a regular weighing, and the other codes in use.
REGULAR_MODE = 3
IRREGULAR_MODES = (0, 1, 2, 4, 7)

# Sentinel element ID, recorded when a scale reads no tag or the hook is empty.
NO_TAG = 0

# Lookback window and sample size of a tare poll.
TARE_LOOKBACK = timedelta(minutes=30)
TARE_SAMPLE_SIZE = 5
