"""The three warehouse models, star, snowflake and junction, and the migrations that load them."""
