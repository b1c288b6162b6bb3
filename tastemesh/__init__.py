"""Rating analytics and top-N recommendation on Apache Spark."""

from tastemesh.session import create_session

__all__ = ["create_session"]
__version__ = "0.1.0"
