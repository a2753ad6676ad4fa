"""Models trained on the sales data."""

from lakeferry.plans.models.demand import weekly_demand_forecast
from lakeferry.plans.models.recommendations import product_recommendations
from lakeferry.plans.models.repeat_purchase import repeat_purchase_scores
from lakeferry.plans.models.segments import customer_segments

__all__ = [
    "customer_segments",
    "product_recommendations",
    "repeat_purchase_scores",
    "weekly_demand_forecast",
]
