"""Management reports: aggregates and KPIs by plant, organization, supplier and fiscal period."""
