"""Flight-specific DataFrame transformations for preprocessing, validation and feature engineering."""
