"""Business parameters shared by all jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from decimal import Decimal

DELIVERY_PLATFORMS = ("ZARPIX", "KOMELU", "TRAVOQ", "NUBEKO")


@dataclass(frozen=True)
class Settings:
    """Reconciliation scope, period and tolerances.

    Attributes:
        as_of: Run date. Determines the rolling period; see `cutoff`.
        platforms: Platforms to reconcile. Each is matched independently.
        months_back: Number of full months before the `as_of` month that are still open.
        lookback_days: Days of sales to include before the cutoff, as they may settle after it.
        fee: Known amount that a platform withholds from or adds to a payout.
        fee_tolerance: Maximum deviation from `fee` for a difference to count as a fee, inclusive.
        max_diff: Maximum difference accepted by the nearest-match stage, inclusive.
        ok_tolerance: Differences below this threshold are treated as rounding noise.
        bank_account_key: Ledger key of the debit account.
        platform_account_keys: Overrides for credit account keys, which default to the platform.
        calendar_fanout: Multiply expected amounts by the remaining business days in the calendar,
            as the legacy view does. Use only for comparison with legacy output.
        loose_names: Ignore case, accents and trailing spaces when comparing platform and
            branch names.
        tax_rate: Tax rate applied to payments.
    """

    as_of: date = field(default_factory=date.today)
    platforms: tuple[str, ...] = DELIVERY_PLATFORMS[:1]
    months_back: int = 2
    lookback_days: int = 30
    fee: Decimal = Decimal("13.92")
    fee_tolerance: Decimal = Decimal("0.75")
    max_diff: Decimal = Decimal("800.00")
    ok_tolerance: Decimal = Decimal("0.02")
    bank_account_key: str = "BANK"
    platform_account_keys: Mapping[str, str] = field(default_factory=dict, hash=False)
    calendar_fanout: bool = False
    loose_names: bool = False
    tax_rate: float = 0.16

    def __post_init__(self) -> None:
        if isinstance(self.platforms, str) or not self.platforms:
            raise ValueError("platforms must be a non-empty list of names")
        object.__setattr__(self, "platforms", tuple(dict.fromkeys(self.platforms)))
        object.__setattr__(
            self, "platform_account_keys", dict(self.platform_account_keys)
        )
        if self.months_back < 0 or self.lookback_days < 0:
            raise ValueError("months_back and lookback_days must not be negative")
        for name in ("fee", "fee_tolerance", "max_diff", "ok_tolerance"):
            amount = Decimal(str(getattr(self, name)))
            if amount < 0 or amount != round(amount, 2):
                raise ValueError(
                    f"{name} must be whole cents and not negative, got {amount}"
                )
            object.__setattr__(self, name, round(amount, 2))

    @property
    def cutoff(self) -> date:
        """The first day of the open period."""
        year, month = divmod(
            self.as_of.year * 12 + self.as_of.month - 1 - self.months_back, 12
        )
        return date(year, month + 1, 1)

    @property
    def first_sale_date(self) -> date:
        """The earliest sale date in the lookback window."""
        return self.cutoff - timedelta(days=self.lookback_days)

    @property
    def last_close(self) -> date:
        """The latest accounting close date: the first day of the `as_of` month."""
        return self.as_of.replace(day=1)

    def account_key(self, platform: str) -> str:
        """Return the ledger key of the account credited for a platform's deposits."""
        return self.platform_account_keys.get(platform, platform)


# Reports default to a fixed close so that results are reproducible.
MARCH_CLOSE = Settings(as_of=date(2024, 3, 15))
MARCH_CLOSE_ALL_PLATFORMS = replace(MARCH_CLOSE, platforms=DELIVERY_PLATFORMS)
