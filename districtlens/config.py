"""Parameters of a situation-tracking run.

Every literal the jobs depend on (country, dates, name spellings, exclusions,
month labels) lives here, so a run for another country or period is a new
``SituationConfig`` rather than a code change.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from types import MappingProxyType
from typing import Mapping

# Full English month names, January first.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# Label of the copy of each event that stands for the grand total.
CUMULATIVE = "Cumulative"


def _frozen(mapping: dict[str, str]) -> Mapping[str, str]:
    return MappingProxyType(dict(mapping))


@dataclass(frozen=True)
class SituationConfig:
    """All parameters of one dashboard build."""

    # The country as the incident feed spells it, its boundary-file code and its
    # two-letter funding code.
    country: str = "Nerovia"
    iso3: str = "XNV"
    country_code: str = "XN"

    # How the hand-kept sheets and the funding exports are delivered, "parquet" or
    # "csv", and the folder of the CSV files if they don't lie with the other tables.
    sheet_format: str = "parquet"
    funding_format: str = "parquet"
    csv_root: str | None = None

    # Incident window; ``end_date=None`` means the run date.
    start_date: str = "2021-01-01"
    end_date: str | None = None

    # Feed spellings of split areas mapped to the boundary file's spelling.
    admin2_aliases: Mapping[str, str] = field(default_factory=lambda: _frozen({
        "Port Aster-East": "Port Aster (East)",
        "Port Aster-West": "Port Aster (West)",
        "Port Aster-North": "Port Aster (North)",
        "Port Aster-South": "Port Aster (South)",
    }))
    admin1_aliases: Mapping[str, str] = field(default_factory=lambda: _frozen({
        "Kelmar-East": "Kelmar (East)",
        "Kelmar-West": "Kelmar (West)",
        "Kelmar-North": "Kelmar (North)",
        "Kelmar-South": "Kelmar (South)",
        "Tovan-East": "Tovan (East)",
        "Tovan-West": "Tovan (West)",
    }))

    # Month labels the monthly summaries keep, in display order; any other
    # label falls into one null group.
    month_levels: tuple[str, ...] = MONTH_NAMES[:7] + (CUMULATIVE,)

    # Datetime pattern of the month label. The default full month name has no
    # year, so the same month of different years shares a label; "yyyy-MM"
    # keeps them apart (month_levels must then list such labels).
    month_label_pattern: str = "MMMM"

    # District-by-month scaffold appended to the overlay: month starts from
    # ``scaffold_start`` to ``scaffold_end`` plus one undated cumulative period.
    scaffold_start: str = "2021-01-01"
    scaffold_end: str = "2021-07-01"

    # Funding: contribution year, forecast probabilities kept, pinned extract,
    # period window and exclusions.
    contribution_year: int = 2021
    forecast_probabilities: tuple[str, ...] = ("High", "Medium")
    pinned_extract: str = "2021-07-19"
    funding_period: tuple[str, str] = ("2021-08-01", "2022-01-31")
    flagged_period: tuple[str, str] = ("2021-06-01", "2021-11-30")
    excluded_commodity: str = "Fortified Paste"
    excluded_budget_line: str = "XN01.08.041.CPA2"

    # Alternative funding export: period window, spreadsheet day zero and the
    # modality recode applied after aggregation.
    alt_period: tuple[str, str] = ("2021-07-01", "2021-12-31")
    serial_origin: str = "1899-12-30"
    modality_aliases: Mapping[str, str] = field(default_factory=lambda: _frozen({
        "CBT and Commodity Voucher": "C&V",
    }))

    # Event types drawn in the density chart and the number of grid points.
    density_types: tuple[str, ...] = ("Battles", "Protests", "Explosions/Remote violence")
    density_points: int = 512


# Settings that reproduce the original script's behaviour where it differs from
# what it evidently meant: day zero of spreadsheet serials.
COMPAT_SERIAL_ORIGIN = "1900-01-01"

DEFAULT = SituationConfig()
