"""Mine package dependencies from build files and infer runtime environments for Python projects with Spark."""

__version__ = "0.1.0"
