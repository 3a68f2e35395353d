"""``python -m loamline.llm JOB --data-dir FOLDER [options]``"""

import sys

from loamline.cli import main
from loamline.llm.jobs import TOPICS

if __name__ == "__main__":
    sys.exit(main(topics=TOPICS))
