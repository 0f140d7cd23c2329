"""Jobs for loan applications, applicants' previous credits and monthly balances."""
