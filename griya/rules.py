"""Market-specific configuration: scope filters, vocabulary, default values and outlier bounds."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Rules:
    """Data cleaning rules. Override any field by keyword, or with a JSON file on the command line."""

    # Scope filters. The city is compared untrimmed, so it includes the space after the comma in the address.
    # Set it to None to include all cities.
    city: str | None = " Tangerang"
    property_type: str = "Rumah"
    certificate: str = "SHM - Sertifikat Hak Milik"

    # Price units in match order, each mapped to the power of ten that converts it to millions.
    price_units: Mapping[str, int] = field(
        default_factory=lambda: {"Triliun": 6, "Miliar": 3, "Juta": 0}
    )
    area_unit: str = "m²"
    power_unit: str = "Watt"
    # Placeholder values the site shows when a seller selects "other" for electrical power.
    unknown_power: Sequence[str] = ("Lainnya Watt", "lainnya Watt")

    # Lower-case amenity keywords that indicate a housing estate.
    estate_keywords: Sequence[str] = (
        "lapangan",
        "gym",
        "jogging",
        "playground",
        "one gate system",
    )
    # Lower-case labels for both furnishing and condition, because sellers mix up the two fields.
    poor_labels: Sequence[str] = ("unfurnished", "butuh renovasi")
    good_labels: Sequence[str] = (
        "furnished",
        "semi furnished",
        "bagus",
        "bagus sekali",
        "baru",
        "sudah renovasi",
    )

    # Defaults for mart columns whose value is missing from the ad.
    room_defaults: Mapping[str, int] = field(
        default_factory=lambda: {"KM": 1, "KMP": 0, "KP": 0, "KT": 1}
    )
    default_condition: str = "Bagus"

    # Upper bounds on mart columns: `below` is exclusive and `at_most` is inclusive.
    below: Mapping[str, int] = field(
        default_factory=lambda: {"price": 10_000, "Listrik": 20_000, "KM": 10}
    )
    at_most: Mapping[str, int] = field(
        default_factory=lambda: {
            "Lantai": 4,
            "KMP": 2,
            "KP": 2,
            "KT": 20,
            "LB": 1000,
            "LT": 1000,
        }
    )

    # The models' price range (bounds exclusive), and the number of donor rows used to impute the furnishing feature.
    price_band: Sequence[int] = (150, 10_000)
    feature_donors: int = 3

    # Opt-in corrections. They are disabled by default because each one changes existing dashboard metrics.
    latest_copy: bool = False
    exact_prices: bool = False
    numeric_floors: bool = False

    # Class medians are exact by default. If set, they are approximate, with a relative rank error of at most 1 / accuracy.
    median_accuracy: int | None = None

    # The stored price model is embedded in the query plan, so models with more nodes than this are rejected.
    max_model_nodes: int = 100_000


DEFAULT_RULES = Rules()
