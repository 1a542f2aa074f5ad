"""Models learned from telemetry: features, fitting and scoring. ``plans.training`` runs them."""
