"""DataFrame transformations for preparing sessions and for fitting, applying and evaluating models."""
