"""Models that split staged contact data into de-identified data for analysts and PII restricted to marketing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions.columns import alias_columns
from feira.functions.hashing import NAME_MASK, pseudonymize
from feira.functions.text import after_first_comma
from feira.models.declarations import CUSTOMER_CONTACTS


def customer_security(contacts: DataFrame) -> DataFrame:
    """Add hashed, masked or generalized versions of the plaintext PII columns."""
    return contacts.select(
        *CUSTOMER_CONTACTS,
        *alias_columns(
            email_hash=pseudonymize("email"),
            phone_number_hash=pseudonymize("phone_number"),
            real_name_masked=F.lit(NAME_MASK),
            home_address_generalized=after_first_comma("home_address"),
        ),
    )


def customers_anonymized(security: DataFrame) -> DataFrame:
    """Select only the de-identified customer columns."""
    return security.select(
        "customer_id",
        *alias_columns(
            email_id="email_hash",
            phone_id="phone_number_hash",
            customer_name="real_name_masked",
            city_state_zip="home_address_generalized",
        ),
        "original_city",
        "original_state",
    )


def customers_crm(security: DataFrame) -> DataFrame:
    """Select only the plaintext contact columns."""
    return security.select(*CUSTOMER_CONTACTS)
