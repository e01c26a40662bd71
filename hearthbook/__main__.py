from hearthbook.cli import main

raise SystemExit(main())
