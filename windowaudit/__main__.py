from windowaudit.cli import main

raise SystemExit(main())
