"""Online retail pipelines: real-time KPIs, archiving and product analytics on the invoice topic."""
