"""Room taxonomies and keyword rule sets.

A taxonomy is an ordered list of categories; a category's position is its id and also its
priority when two categories tie on keyword score.  Keywords are kept exactly as written:
they are matched against normalised text, so a keyword with an accent or a dot can never
match.  That is deliberate and preserved, because normalising the keywords would turn them
into duplicates of their neighbours and change which category wins.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Taxonomy:
    """Ordered categories with their keywords and the default category id."""

    name: str
    categories: tuple[str, ...]
    keywords: tuple[tuple[str, ...], ...]
    default_id: int
    # Pairs (boosted, partner): the boosted category gains one point in the weighted rules
    # when both it and its partner scored.
    boosts: tuple[tuple[int, int], ...] = field(default=())

    def __post_init__(self) -> None:
        if len(self.categories) != len(self.keywords):
            raise ValueError("every category needs a keyword list")
        if not 0 <= self.default_id < len(self.categories):
            raise ValueError("default category id out of range")

    @property
    def size(self) -> int:
        return len(self.categories)

    def id_of(self, name: str) -> int:
        return self.categories.index(name)

    def flag_names(self) -> list[str]:
        """Feature column names, one per category: has_ + lower-cased name with underscores."""
        return ["has_" + c.lower().replace(" ", "_") for c in self.categories]

    def to_json(self) -> dict:
        return {
            "name": self.name,
            "categories": list(self.categories),
            "keywords": [list(k) for k in self.keywords],
            "default_id": self.default_id,
            "boosts": [list(b) for b in self.boosts],
        }

    @staticmethod
    def from_json(data: dict) -> "Taxonomy":
        return Taxonomy(
            name=data["name"],
            categories=tuple(data["categories"]),
            keywords=tuple(tuple(k) for k in data["keywords"]),
            default_id=int(data["default_id"]),
            boosts=tuple(tuple(b) for b in data.get("boosts", ())),
        )


# The 14 room categories in id order, each with its keywords as written.  Row order is the
# tie-break priority; STANDARD ROOM (12) is the default.
ROOMS = Taxonomy(
    name="rooms",
    categories=(
        "APARTMENT",
        "FAMILY ROOM",
        "STUDIO",
        "SHARED ROOM",
        "SUITE",
        "JUNIOR SUITE",
        "PREMIUM ROOM",
        "DELUXE ROOM",
        "SUPERIOR ROOM",
        "QUADRUPLE ROOM",
        "TRIPLE ROOM",
        "DOUBLE ROOM",
        "STANDARD ROOM",
        "CLASSIC ROOM",
    ),
    keywords=(
        ("APARTMENT", "APARTAMENTO", "APTO"),
        ("FAMILY", "FAMILIA", "FAM"),
        ("STUDIO", "ESTUDIO", "STD"),
        ("SHARED", "COMPARTIDA", "COMPARTIDO", "PARTILHADO", "PARTILHADA"),
        ("SUITE",),
        ("JUNIOR SUITE", "JUNIOR", "JR SUITE", "JR. SUITE", "JSTE"),
        ("PREMIUM", "PREMIUM ROOM", "PRM", "PREMIER"),
        ("DELUXE", "DLX", "LUXURY", "LUJO"),
        ("SUPERIOR", "SUP"),
        ("QUADRUPLE", "QUAD", "CUÁDRUPLE", "CUADRUPLE"),
        ("TRIPLE", "TPL"),
        ("DOUBLE", "DOBLE", "DBL"),
        ("STANDARD", "ESTÁNDAR", "ESTANDAR"),
        ("CLASSIC", "CLÁSICO", "CLASICO", "CLS"),
    ),
    default_id=12,
    # JUNIOR SUITE is boosted over SUITE, DELUXE ROOM over STANDARD ROOM.
    boosts=((5, 4), (7, 12)),
)

# The older taxonomy: a different id order (which is also its tie priority), STE and APT
# added, and no PREMIER, LUXURY, LUJO, PARTILHADO or PARTILHADA.  Default is STANDARD ROOM (8).
LEGACY_ROOMS = Taxonomy(
    name="rooms_legacy",
    categories=(
        "SUITE",
        "JUNIOR SUITE",
        "PREMIUM ROOM",
        "DELUXE ROOM",
        "SUPERIOR ROOM",
        "QUADRUPLE ROOM",
        "TRIPLE ROOM",
        "DOUBLE ROOM",
        "STANDARD ROOM",
        "CLASSIC ROOM",
        "APARTMENT",
        "STUDIO",
        "SHARED ROOM",
        "FAMILY ROOM",
    ),
    keywords=(
        ("SUITE", "STE"),
        ("JUNIOR SUITE", "JUNIOR", "JR SUITE", "JR. SUITE", "JSTE"),
        ("PREMIUM", "PREMIUM ROOM", "PRM"),
        ("DELUXE", "DLX"),
        ("SUPERIOR", "SUP"),
        ("QUADRUPLE", "QUAD", "CUÁDRUPLE", "CUADRUPLE"),
        ("TRIPLE", "TPL"),
        ("DOUBLE", "DOBLE", "DBL"),
        ("STANDARD", "ESTÁNDAR", "ESTANDAR"),
        ("CLASSIC", "CLÁSICO", "CLASICO", "CLS"),
        ("APARTMENT", "APARTAMENTO", "APTO", "APT"),
        ("STUDIO", "ESTUDIO", "STD"),
        ("SHARED", "COMPARTIDA", "COMPARTIDO"),
        ("FAMILY", "FAMILIA", "FAM"),
    ),
    default_id=8,
)

# Rate, guest and bed words deleted from normalised text before rule matching, in this
# order.  NIÑO and NIÑOS keep their accent and so never match normalised text.
IGNORE_TERMS: tuple[str, ...] = (
    "NONREFUNDABLE",
    "NO REEMBOLSABLE",
    "NO AMENDMENTS",
    "SIN CAMBIOS",
    "TARIFA",
    "RATE",
    "PAX",
    "ADULTS",
    "ADULTOS",
    "CHILD",
    "NIÑO",
    "NIÑOS",
    "CHILDREN",
    "EXTRA",
    "BED",
    "CAMA",
)

# Words of the bed-type feature and the non-refundable-rate feature of the labelled table.
BED_WORDS: tuple[str, ...] = ("KING", "QUEEN", "TWIN", "DOUBLE", "SINGLE")
NONREFUNDABLE_PHRASES: tuple[str, ...] = ("NONREFUNDABLE", "NO REEMBOLSABLE")

# Room-type words the profile looks for in upper-cased raw text, in report order.
PROFILE_KEYWORDS: tuple[str, ...] = (
    "APARTMENT",
    "STANDARD",
    "DOUBLE",
    "TRIPLE",
    "CLASSIC",
    "SUPERIOR",
    "DELUXE",
    "PREMIUM",
    "JUNIOR SUITE",
    "SUITE",
    "QUADRUPLE",
    "STUDIO",
    "SHARED",
    "FAMILY",
)
UNKNOWN_KEYWORD = "UNKNOWN"

# Lower-case Spanish markers of the profile's language guess; accents matter.
SPANISH_MARKERS: tuple[str, ...] = ("días", "noches", "reembolsable", "empaquetada")

# Doubtful predictions are queued for review below this confidence.
REVIEW_THRESHOLD = 0.6
