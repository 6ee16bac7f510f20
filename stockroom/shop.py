"""Business constants of one shop, passed to operators instead of hard-coding them."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ShopProfile:
    """Who the seller buys from and where they sell.

    brand            lower-case text that marks a listing as the supplier's goods
    brand_label      brand as shown in reports
    supplier_base_url base of the supplier's site, for absolute product URLs
    listing_url_prefix marketplace URL that a listing id is appended to
    marketplace      marketplace code stamped on loaded listings
    source_system    supplier code stamped on catalog snapshots
    currency         currency of supplier prices
    max_pages        most collection pages read per category in one crawl
    """

    brand: str = "voltra"
    brand_label: str = "Voltra"
    supplier_base_url: str = "https://shop.voltra.example"
    listing_url_prefix: str = "https://www.markethub.example/listing/"
    marketplace: str = "MARKETHUB"
    source_system: str = "VOLTRA"
    currency: str = "KES"
    max_pages: int = 60


@dataclass(frozen=True)
class PricingRules:
    """Fees and commission rates of the pricing formula.

    price  = ceil((cost + ds_fee + errand_fee + profit_floor) / (1 - rate))
    profit = price * (1 - rate) - cost - (ds_fee + errand_fee)
    """

    ds_fee: str = "100"
    errand_fee: str = "150"
    profit_floor: str = "350"
    default_rate: str = "0.15"
    phone_rate: str = "0.06"
    phone_categories: tuple[str, ...] = field(default=("Phone Accessories",))
    max_cost: str = "15000"


DEFAULT_PROFILE = ShopProfile()
DEFAULT_RULES = PricingRules()
