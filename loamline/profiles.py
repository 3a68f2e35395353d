"""Delivery formats and their format-specific rules.

Each delivery specifies its profile in a column. Operators translate the rules into expressions over
that column, so a single query plan processes deliveries of all formats.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = TypeVar("Rule")

# Name prefixes of parameters with categorical rather than numeric values.
CATEGORICAL_PREFIXES = ("Lime", "Texture", "Peat")


@dataclass(frozen=True)
class Profile:
    """Processing rules for one delivery format.

    Attributes:
        name: The value of ``deliveries.profile``.
        n_blocks: The number of tables stacked on the sheet.
        by_id_range: Whether blocks are defined by a lab ID range instead of an anchor and row count.
        roster_block: The block that lists every sample in the delivery.
        upland_by_name: Whether upland visits join on event name instead of site and date token.
        cleans_values: Whether no-data markers are recognised and spaces are removed.
        categorical_prefixes: Name prefixes of parameters with categorical values.
        completed_by_hand: Whether manual overrides apply and unresolved samples are only warnings.
        loads_non_detects: Whether results below the detection limit can be loaded with a flag.
    """

    name: str
    n_blocks: int
    by_id_range: bool = False
    roster_block: int = 2
    upland_by_name: bool = False
    cleans_values: bool = True
    categorical_prefixes: tuple[str, ...] = CATEGORICAL_PREFIXES
    completed_by_hand: bool = False
    loads_non_detects: bool = False


ID_RANGE = Profile(
    "id_range",
    n_blocks=2,
    by_id_range=True,
    roster_block=1,
    upland_by_name=True,
    cleans_values=False,
    categorical_prefixes=("Lime_estimate", "Texture_Categorical", "Peat_Thickness_cm"),
)
THREE_BLOCKS = Profile("three_blocks", n_blocks=3)
TWO_BLOCKS = Profile("two_blocks", n_blocks=2)
HAND_METADATA = Profile(
    "hand_metadata", n_blocks=2, completed_by_hand=True, loads_non_detects=True
)

PROFILES = (ID_RANGE, THREE_BLOCKS, TWO_BLOCKS, HAND_METADATA)
COUNTED_PROFILES = tuple(profile for profile in PROFILES if not profile.by_id_range)


def get_profile(name: str) -> Profile:
    """Return the profile with the given name. Raises ``ValueError`` if the name is unknown."""
    profiles_by_name = {profile.name: profile for profile in PROFILES}
    if name not in profiles_by_name:
        raise ValueError(
            f"no profile is named {name}; choose from {', '.join(profiles_by_name)}"
        )
    return profiles_by_name[name]


def profile_satisfies(predicate: Callable[[Profile], bool]) -> Column:
    """Return a condition that the row's ``profile`` is known and satisfies ``predicate``."""
    return profile_in([profile for profile in PROFILES if predicate(profile)])


def profile_in(profiles: Iterable[Profile]) -> Column:
    """Return a condition that the row's ``profile`` is one of ``profiles``."""
    return F.expr(
        " OR ".join(f"profile = '{profile.name}'" for profile in profiles) or "false"
    )


def per_profile(
    get_rule: Callable[[Profile], Rule], to_column: Callable[[Rule], Column] = F.lit
) -> Column:
    """Build a CASE expression that selects the rule for each row's ``profile``.

    ``to_column`` converts the rule to a column, a literal by default. Unknown profiles yield null.
    """
    profiles_by_rule = defaultdict(list)
    for profile in PROFILES:
        profiles_by_rule[get_rule(profile)].append(profile)
    first_case, *other_cases = (
        (profile_in(group), to_column(rule)) for rule, group in profiles_by_rule.items()
    )
    return reduce(lambda acc, case: acc.when(*case), other_cases, F.when(*first_case))
