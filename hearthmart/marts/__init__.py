"""The silver views, the five gold marts and the dashboard cards that read them."""
