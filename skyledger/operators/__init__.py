"""DataFrame -> DataFrame operators: cleaning, staging, alerts, marts, serving, tracks."""
