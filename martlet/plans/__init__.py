"""The campaign application: staging, the KPI mart, checks, audits and reports."""
