"""Table and column descriptions, and column-level lineage."""

from feira.models.lineage import MODELS, STAGING_VIEWS
from feira.sources.schemas import SCHEMAS
from feira.storage.catalog import Descriptions
from feira.storage.warehouse import CONTACT_COLUMNS, Layer

_TABLE_DESCRIPTIONS = {
    "customer_pii": "The contact data given with each order",
    "geolocation": "Sampled map points, many for each zip prefix",
    "raw_orders": "Order headers with their status and milestones",
    "order_items": "Order lines, one for each unit sold",
    "order_payments": "The one or more payments of each order",
    "order_reviews": "Answers to the survey that follows an order",
    "products": "The products on offer, with category and size",
    "sellers": "The sellers and where they ship from",
    "category_translation": "The English name of each product category",
    "exchange_rates": "The history of daily exchange rates",
}

_LAYER_DESCRIPTIONS = {
    Layer.RAW: "as loaded",
    Layer.STAGING: "cleaned and typed, with every row kept",
    Layer.INTERMEDIATE: "each clear value next to its protected form",
    Layer.MARTS: "as published for analysts, with no contact column in clear",
    Layer.RESTRICTED: "in clear, for marketing only",
}

_COLUMN_DESCRIPTIONS = {
    "line_no": "Position of the row in its source file; higher is later.",
    "customer_id": "Id that the shop issues to the buyer of one order. A person has many.",
    "real_name": "The buyer's full name.",
    "email": "The buyer's e-mail address.",
    "phone_number": "The buyer's phone number, in the format given.",
    "home_address": "The buyer's full address, often with coordinates.",
    "original_city": "The buyer's city, as spelled in the order.",
    "original_state": "The buyer's state, as spelled in the order.",
    "email_hash": "SHA-256 of the cleaned e-mail address, in hex.",
    "phone_number_hash": "SHA-256 of the trimmed phone number, in hex.",
    "real_name_masked": "A fixed mask in place of the name.",
    "home_address_generalized": "The address from its first comma to the end of that line.",
    "email_id": "Pseudonym of the e-mail address, equal for all orders of a person.",
    "phone_id": "Pseudonym of the phone number.",
    "customer_name": "A fixed mask in place of the name.",
    "city_state_zip": "The address without its first part, which is usually the street.",
    "geolocation_zip_code_prefix": "First five digits of the point's zip code.",
    "latitude": "Degrees north of the equator; negative in most of Brazil.",
    "longitude": "Degrees east of Greenwich; negative in Brazil.",
    "city": "The city in which the point lies.",
    "state": "Code of the state in which the point lies.",
    "order_id": "Id of the order.",
    "order_status": "How far the order has come, such as shipped, delivered or canceled.",
    "order_purchase_timestamp": "When the order was placed, in UTC.",
    "order_approved_at": "When its payment was approved, in UTC.",
    "order_delivered_carrier_date": "When it was handed to the carrier, in UTC.",
    "order_delivered_customer_date": "When it reached the buyer, in UTC.",
    "order_estimated_delivery_date": "The day of delivery that was promised.",
    "order_item_sk": "Surrogate key of the line, from the order's id and the line's number.",
    "order_item_id": "Number of the line within its order.",
    "shipping_limit_date": "Deadline for handing the unit to the carrier, in UTC.",
    "price": "Price of the unit in BRL.",
    "freight_value": "Freight charged for the unit in BRL.",
    "payment_sk": "Surrogate key of the payment, from the order's id and the payment's number.",
    "payment_sequential": "Number of the payment within its order.",
    "payment_type": "Means of payment, such as credit_card or boleto.",
    "payment_installments": "Number of instalments.",
    "payment_value": "Amount paid in BRL.",
    "review_id": "Id of the survey. One may cover several orders.",
    "review_score": "Stars given, from 1 to 5.",
    "review_comment_title": "Headline that the buyer wrote.",
    "review_comment_message": "Free text that the buyer wrote. It may hold contact data.",
    "review_creation_date": "When the survey was sent, in UTC.",
    "review_answer_timestamp": "When it was answered, in UTC.",
    "product_id": "Id of the product.",
    "category_name": "The product's category in Portuguese, or unknown.",
    "name_length": "Characters in the product's name.",
    "description_length": "Characters in the product's description.",
    "photos_quantity": "Number of photos in the offer.",
    "weight_g": "Weight in grams.",
    "length_cm": "Length in centimetres.",
    "height_cm": "Height in centimetres.",
    "width_cm": "Width in centimetres.",
    "seller_id": "Id of the seller.",
    "seller_zip_code_prefix": "First five digits of the seller's zip code.",
    "seller_city": "The seller's city.",
    "seller_state": "Code of the seller's state.",
    "product_category_name": "Name of the category in Portuguese.",
    "category_name_english": "Name of the category in English.",
    "date": "The day for which the rate holds.",
    "exchange_rate": "Units of the target currency for one unit of the source currency.",
    "source_currency": "Code of the currency that is converted.",
    "target_currency": "Code of the currency that it is converted to.",
}

# Maps each renamed model column to its raw source column.
_RENAMED_COLUMNS = {
    "latitude": "geolocation_lat",
    "longitude": "geolocation_lng",
    "city": "geolocation_city",
    "state": "geolocation_state",
    "category_name": "product_category_name",
    "name_length": "product_name_lenght",
    "description_length": "product_description_lenght",
    "photos_quantity": "product_photos_qty",
    **{
        column: f"product_{column}"
        for column in ("weight_g", "length_cm", "height_cm", "width_cm")
    },
    "category_name_english": "product_category_name_english",
    "date": "rate_date",
}

# Maps each derived model column to its raw source columns and the PII protection applied.
_DERIVED_COLUMNS = {
    "order_item_sk": (["order_id", "order_item_id"], None),
    "payment_sk": (["order_id", "payment_sequential"], None),
    **dict.fromkeys(["email_hash", "email_id"], (["email"], "hashed")),
    **dict.fromkeys(["phone_number_hash", "phone_id"], (["phone_number"], "hashed")),
    **dict.fromkeys(["real_name_masked", "customer_name"], ([], "masked")),
    **dict.fromkeys(
        ["home_address_generalized", "city_state_zip"],
        (["home_address"], "generalized"),
    ),
}

DESCRIPTIONS = Descriptions(
    tables={
        table: f"{_TABLE_DESCRIPTIONS[table]}, {_LAYER_DESCRIPTIONS[Layer.RAW]}."
        for table in STAGING_VIEWS
    }
    | {
        name: f"{_TABLE_DESCRIPTIONS[model.source_table]}, {_LAYER_DESCRIPTIONS[model.layer]}."
        for name, model in MODELS.items()
    },
    columns={
        raw_column: _COLUMN_DESCRIPTIONS[column]
        for column, raw_column in _RENAMED_COLUMNS.items()
    }
    | _COLUMN_DESCRIPTIONS,
)


def get_source_columns(table: str, column: str) -> list[str]:
    """Return the columns of a raw table that a model column is derived from."""
    if column in SCHEMAS[table]:
        return [column]
    return (
        [_RENAMED_COLUMNS[column]]
        if column in _RENAMED_COLUMNS
        else _DERIVED_COLUMNS[column][0]
    )


def get_pii_protection(column: str) -> str | None:
    """Return a column's PII protection (clear, hashed, masked or generalized), or None for non-contact columns."""
    return (
        "clear"
        if column in CONTACT_COLUMNS
        else _DERIVED_COLUMNS.get(column, ([], None))[1]
    )
