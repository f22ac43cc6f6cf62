"""Business parameters for the jobs and their default values."""

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Segment:
    """Optional market and plan filters; an unset filter matches all customers.

    The plan filter applies to the first plan in cohort reports, each term's plan in churn reports and the current plan
    in risk reports.
    """

    market_id: int | None = None
    plan_id: int | None = None


@dataclass(frozen=True)
class BillingRules:
    """Billing frequency by plan, and the revenue split between rights holders and the business."""

    monthly_plans: tuple[int, ...] = (1, 2, 3, 4)
    annual_plans: tuple[int, ...] = (5,)
    royalty_share: Decimal = Decimal("0.70")
    margin_share: Decimal = Decimal("0.30")

    def __post_init__(self) -> None:
        if overlapping_plans := set(self.monthly_plans) & set(self.annual_plans):
            raise ValueError(
                f"plans {sorted(overlapping_plans)} can't be both monthly and annual"
            )


@dataclass(frozen=True)
class RiskRules:
    """Thresholds for the four churn risk indicators."""

    low_minutes: int = 30
    """Low-activity threshold for mean daily minutes. Long-tenured subscribers below half this value are dormant."""
    activity_days: int = 7
    """Lookback window for listening activity, in days before the as-of date."""
    failed_days: int = 30
    """Lookback window for failed payments, in days before the as-of date."""
    expiry_days: int = 15
    """A term that ends within this many days is flagged as expiring."""
    tenure_months: int = 6
    """Number of 30-day months after which a subscriber is considered long-tenured."""
    annual_marker: str = "anual"
    """Plans whose name contains this substring (case-insensitive) are never flagged as expiring."""

    def __post_init__(self) -> None:
        for name in (
            "low_minutes",
            "activity_days",
            "failed_days",
            "expiry_days",
            "tenure_months",
        ):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} can't be negative")


@dataclass(frozen=True)
class RiskLabels:
    """Risk report labels: a diagnosis for each risk indicator and a recommended action for each tier."""

    low_activity: str = "Baja actividad. "
    failed_payment: str = "Pagos fallidos. "
    expiring: str = "Suscripción por vencer. "
    dormant: str = "Antiguo e inactivo. "
    healthy: str = "Cliente saludable."
    tiers: tuple[str, ...] = (
        "Bajo - Sin acción inmediata",
        "Medio - Monitorear",
        "Alto - Ofrecer descuento o engagement",
        "Muy Alto - Contactar inmediatamente",
    )
    """Tier labels indexed by risk score, starting at 0. The last tier also applies to all higher scores."""


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters and seed for the churn model's random forest."""

    trees: int = 100
    max_depth: int = 6
    seed: int = 42
