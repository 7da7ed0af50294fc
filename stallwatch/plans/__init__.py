"""The layered data model: dependencies between staging, intermediate and mart relations."""
