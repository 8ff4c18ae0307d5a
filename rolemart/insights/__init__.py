"""Market analyses not covered by the marts, computed from Silver or from the version history in Bronze."""
