"""Registry of warehouse models, with their layers, parents and contracts."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from feira.models import declarations, protection, staging
from feira.storage.warehouse import Layer


@dataclass(frozen=True)
class Model:
    """A named, row-level transformation of ``parent``, which is a raw table or another model."""

    name: str
    layer: Layer
    parent: str
    transform: Callable[[DataFrame], DataFrame] = lambda df: df
    contract: Mapping[str, str] | None = None

    @property
    def is_view(self) -> bool:
        """Whether the model is a view. Only marts are materialized, so each is one projection over one scan."""
        return self.layer in (Layer.STAGING, Layer.INTERMEDIATE)

    @property
    def lineage(self) -> list["Model"]:
        """The chain of models from the staging view to this one."""
        return [*MODELS[self.parent].lineage, self] if self.parent in MODELS else [self]

    @property
    def source_table(self) -> str:
        return self.lineage[0].parent

    def derive(self, df: DataFrame) -> DataFrame:
        """Compute the model from its raw source rows by applying each transformation in its lineage."""
        for model in self.lineage:
            df = model.transform(df)
        return df


# Listed in dependency order: each model follows its parent.
_ALL_MODELS = (
    Model(
        "stg_customer_pii",
        Layer.STAGING,
        "customer_pii",
        staging.customer_pii,
        declarations.CUSTOMER_CONTACTS,
    ),
    Model(
        "stg_geolocation",
        Layer.STAGING,
        "geolocation",
        staging.geolocation,
        declarations.GEOLOCATION,
    ),
    Model(
        "stg_order", Layer.STAGING, "raw_orders", staging.orders, declarations.ORDERS
    ),
    Model(
        "stg_order_items",
        Layer.STAGING,
        "order_items",
        staging.order_items,
        declarations.ORDER_ITEMS,
    ),
    Model(
        "stg_order_payments",
        Layer.STAGING,
        "order_payments",
        staging.order_payments,
        declarations.ORDER_PAYMENTS,
    ),
    Model(
        "stg_order_reviews",
        Layer.STAGING,
        "order_reviews",
        staging.order_reviews,
        declarations.ORDER_REVIEWS,
    ),
    Model("stg_products", Layer.STAGING, "products", staging.products),
    Model(
        "stg_sellers", Layer.STAGING, "sellers", staging.sellers, declarations.SELLERS
    ),
    Model(
        "stg_product_category_translation",
        Layer.STAGING,
        "category_translation",
        staging.category_translation,
    ),
    Model(
        "stg_exchange_rates", Layer.STAGING, "exchange_rates", staging.exchange_rates
    ),
    Model(
        "int_customer_security",
        Layer.INTERMEDIATE,
        "stg_customer_pii",
        protection.customer_security,
    ),
    Model(
        "dim_customers_anonymized",
        Layer.MARTS,
        "int_customer_security",
        protection.customers_anonymized,
        declarations.CUSTOMERS_ANONYMIZED,
    ),
    Model(
        "dim_customers_crm",
        Layer.RESTRICTED,
        "int_customer_security",
        protection.customers_crm,
        declarations.CUSTOMER_CONTACTS,
    ),
    Model("dim_geolocation", Layer.MARTS, "stg_geolocation"),
    Model("dim_order", Layer.MARTS, "stg_order"),
    Model("dim_order_items", Layer.MARTS, "stg_order_items"),
    Model("dim_order_payments", Layer.MARTS, "stg_order_payments"),
    Model("dim_order_reviews", Layer.MARTS, "stg_order_reviews"),
    Model("dim_products", Layer.MARTS, "stg_products"),
    Model("dim_sellers", Layer.MARTS, "stg_sellers"),
    Model(
        "dim_product_category_translation",
        Layer.MARTS,
        "stg_product_category_translation",
    ),
    Model("dim_exchange_rates", Layer.MARTS, "stg_exchange_rates"),
)

MODELS = {model.name: model for model in _ALL_MODELS}
MARTS = tuple(model for model in _ALL_MODELS if not model.is_view)

# Maps each raw table name to its staging view.
STAGING_VIEWS = {
    model.parent: model for model in _ALL_MODELS if model.layer == Layer.STAGING
}
